"""Jobs that connect operators and models to their output tables. All are safe to rerun."""

# Load ID used to backfill rows that predate the store.
HISTORY_LOAD = "history"
