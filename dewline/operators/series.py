"""Time series operations: null filling, lags and leads, train/test splits and run detection.

A series has at most one row per 15-minute interval (35,040 per year), regardless of how many
sensors or messages its site has. Window partition size is therefore bounded by the time range
rather than by data volume. Callers must aggregate their input to that grain first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

TRAIN_SHARE = 0.8


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _last_non_null(column: str, window: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(_cumulative_window(window))


def time_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``ts``."""
    return Window.partitionBy(*keys).orderBy("ts")


def fill_forward(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls with the last non-null value, with no limit on its age."""
    return df.withColumns(
        {name: _last_non_null(name, time_ordered_window(key)) for name in columns}
    )


def fill_backward(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Backward-fill nulls with the next non-null value."""
    desc_window = Window.partitionBy(key).orderBy(F.desc("ts"))
    return df.withColumns({name: _last_non_null(name, desc_window) for name in columns})


def fill_column(column: str, window: WindowSpec) -> Column:
    """Return ``column`` forward-filled and then backward-filled, using a single sort.

    A forward fill leaves only leading nulls, which take the series' first non-null value.
    """
    first_non_null = F.first(column, ignorenulls=True).over(_unbounded_window(window))
    return F.coalesce(_last_non_null(column, window), first_non_null)


def fill_gaps(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Forward-fill and then backward-fill nulls in ``columns``. No rows are added."""
    return df.withColumns(
        {name: fill_column(name, time_ordered_window(key)) for name in columns}
    )


def with_lags(
    df: DataFrame, key: str, columns: Mapping[str, str], offset: int
) -> DataFrame:
    """Add lag columns from ``offset`` rows earlier. ``columns`` maps new names to source names."""
    window = time_ordered_window(key)
    return df.withColumns(
        {name: F.lag(src, offset).over(window) for name, src in columns.items()}
    )


def with_leads(
    df: DataFrame, key: str, columns: Mapping[str, str], offset: int
) -> DataFrame:
    """Add lead columns from ``offset`` rows later. ``columns`` maps new names to source names."""
    window = time_ordered_window(key)
    return df.withColumns(
        {name: F.lead(src, offset).over(window) for name, src in columns.items()}
    )


def latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ts",)
) -> DataFrame:
    """Return the latest row per key, as ordered by ``order_by``.

    Spark keeps one row per key in each task before the shuffle, so large groups do not cause skew.
    """
    if tuple(order_by) == ("ts",):
        return _get_latest_rows(df, keys)
    desc_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked_df = df.withColumn("recency", F.row_number().over(desc_window))
    return ranked_df.filter(F.col("recency") == 1).drop("recency")


def _get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key without sorting long series. Null ``ts`` ranks earliest."""
    timestamp = F.coalesce("ts", F.lit("0001-01-01").cast(df.schema["ts"].dataType))
    agg_exprs = [
        F.max_by(name, timestamp).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def with_run_numbers(df: DataFrame, window: WindowSpec, continues: Column) -> DataFrame:
    """Add a ``run`` number that increments at each row where ``continues`` is false or null."""
    flagged_df = df.withColumn("starts_run", ~F.coalesce(continues, F.lit(False)))
    runs_df = flagged_df.withColumn(
        "run", F.count_if("starts_run").over(_cumulative_window(window))
    )
    return runs_df.drop("starts_run")


def split_by_time(
    df: DataFrame,
    key: str = "site_id",
    train_share: float = TRAIN_SHARE,
    gap_rows: int = 0,
) -> DataFrame:
    """Split each series chronologically, flagging the first ``train_share`` as ``is_train``.

    Also adds ``row_no`` (1-based) and ``last_train_row``. Set ``gap_rows`` to drop that many rows
    before the split, so that test-period values do not leak into training labels.
    """
    window = time_ordered_window(key)
    row_count = F.count("*").over(_unbounded_window(window))
    numbered_df = df.withColumns(
        {
            "row_no": F.row_number().over(window).cast("bigint"),
            "last_train_row": F.floor(row_count * train_share),
        }
    )
    rows_until_split = F.col("last_train_row") - F.col("row_no")
    flagged_df = numbered_df.withColumn("is_train", rows_until_split >= 0)
    return (
        flagged_df.filter(~rows_until_split.between(0, gap_rows - 1))
        if gap_rows
        else flagged_df
    )
