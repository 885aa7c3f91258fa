"""Parquet tables under one root directory, with writes that make any job safe to rerun.

Each table has one writer at a time. It is either appended to, by ``append_once`` and by Spark's
file sink, or rewritten (``create``, ``replace``, ``merge``, ``add_changes``), never both.
"""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline.errors import SchemaMismatchError
from dewline.functions.times import as_utc
from dewline.session import cached, new_scratch_dir
from dewline.sources.dataset import BYTES_PER_BATCH
from dewline.sources.files import HadoopFileSystem
from dewline.sources.tables import Table

# Takes the existing rows of the affected partitions and their changes; returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Number of pending change sets that triggers compaction into the table's partitions.
COMPACTION_THRESHOLD = 60

# Holds the staged rows of a table's latest merge, a change id marker, and a status marker that is
# renamed from _pending to _applied once the rows have been written to the table.
_LAST_MERGE_PATH = "_merges/last"
# Holds one directory per uncompacted change set, named by sequence number and change id.
_PENDING_PATH = "_merges/waiting"
# Records the id of the last change set included in each compaction.
_COMPACTED_PATH = "_merges/compacted"


class Store:
    """Storage for the tables, saved models and stream checkpoints under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, compact_after: int = COMPACTION_THRESHOLD
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self.compact_after = compact_after
        self._locks = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark))

    def path(self, table: Table) -> str:
        """Return the directory of ``table``."""
        return f"{self.root}/{table.name}"

    def sink_path(self, table: Table) -> str:
        """Return the directory where Spark's file sink writes streamed rows for ``table``."""
        return f"{self.root}/streamed/{table.sink}"

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` has been written, ignoring file sink output."""
        return self.files.exists(self.path(table))

    def scan(self, table: Table) -> DataFrame:
        """Read the table with its partition column, for partition pruning; empty if absent."""
        df = self._with_changes(table)
        if table.sink and self.files.exists(self.sink_path(table)):
            sink_df = self._parquet(
                self.sink_path(table), f"{table.scan_schema}, target string"
            )
            df = df.unionByName(_filter_by_target(table, sink_df))
        return df.filter(table.visible) if table.visible else df

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is absent."""
        return self.scan(table).select(table.columns)

    def read_versions(self, table: Table) -> DataFrame:
        """Union the base rows and pending changes without a shuffle. Keys may be duplicated."""
        if self.files.exists(f"{self.path(table)}/{_LAST_MERGE_PATH}/_pending"):
            return self.read(table)
        base_df = self._parquet(self.path(table), table.scan_schema)
        return base_df.select(table.columns).union(
            self._waiting_rows(table).select(table.columns)
        )

    def read_since(self, table: Table, since: datetime) -> DataFrame:
        """Read a day-partitioned table from the UTC date of ``since`` onwards."""
        day_column = table.partitioning.column
        return (
            self.scan(table)
            .filter(F.col(day_column) >= as_utc(since).date())
            .drop(day_column)
        )

    def read_partitions_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` map to."""
        if table.partitioning is None or not self.exists(table):
            return self.read(table)
        return (
            self.scan(table)
            .filter(build_partition_filter(table, df))
            .select(table.columns)
        )

    def stream(self, table: Table, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream a table that has a sink: existing rows first, then each new load and batch.

        New batches are discovered through the sink's metadata log, so past ones are never listed.
        """

        def read_stream(path: str, schema: str, **options) -> DataFrame:
            self.files.make_folder(path)
            reader = self.spark.readStream.schema(schema).options(**options)
            return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)

        self.files.make_folder(f"{self.sink_path(table)}/_spark_metadata")
        loads_df = read_stream(self.path(table), table.schema, recursiveFileLookup=True)
        sink_df = read_stream(
            self.sink_path(table), f"{table.schema}, target string, day date"
        )
        return loads_df.union(_filter_by_target(table, sink_df).select(table.columns))

    def append_once(self, table: Table, df: DataFrame, load_id: str) -> bool:
        """Append ``df`` atomically, creating the table if needed.

        Skip the write and return False if ``load_id`` has already been appended.
        """
        load_path = self._load_folder(table, load_id)
        return self.files.publish_once(load_path, _build_writer(table, df).parquet)

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether a load with this id has been appended."""
        return self.files.exists(self._load_folder(table, load_id))

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows appended under ``load_id``; empty if there is no such load."""
        load_path = self._load_folder(table, load_id)
        return self._parquet(load_path, table.scan_schema).select(table.columns)

    def create(self, table: Table, df: DataFrame) -> bool:
        """Create the table from ``df``, or return False if it already exists."""
        self._claim(table)
        return self.files.publish_once(
            self.path(table), _build_writer(table, df, whole=True).parquet
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._claim(table)
        _build_writer(table, df, whole=True).mode("overwrite").parquet(self.path(table))

    def add_changes(
        self, table: Table, changes: DataFrame, change_id: str | None = None
    ) -> None:
        """Write ``changes`` as a pending change set, without reading or rewriting the table.

        Changes are merged on read with the table's ``fold`` and compacted once ``compact_after``
        change sets are pending. Repeating the latest ``change_id`` is a no-op, which keeps a
        replayed micro-batch from being counted twice.
        """
        self._claim(table)
        table_path = self.path(table)
        encoded_id = quote(change_id or uuid.uuid4().hex, safe="")

        def write_first_version(staging_path: str) -> None:
            initial_df = table.folded(
                _conform_to_schema(table, changes).withColumn(
                    "change", F.lit(encoded_id)
                )
            )
            _build_writer(table, initial_df).parquet(staging_path)
            self.files.make_folder(f"{staging_path}/{_COMPACTED_PATH}/{encoded_id}")

        self.files.publish_once(table_path, write_first_version)
        self.finish_merge(table)
        pending_ids = [entry.partition("_")[2] for entry in self._waiting(table)]
        if encoded_id in pending_ids or self.files.exists(
            f"{table_path}/{_COMPACTED_PATH}/{encoded_id}"
        ):
            return
        change_path = (
            f"{table_path}/{_PENDING_PATH}/change={len(pending_ids):06}_{encoded_id}"
        )
        self.files.publish_once(
            change_path, _conform_to_schema(table, changes).write.parquet
        )
        if len(pending_ids) + 1 >= self.compact_after:
            self.merge(table, changes.limit(0), lambda existing_df, _: existing_df)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key_columns: Sequence[str],
        matched_keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``: replace rows that match on ``key_columns`` and insert the rest.

        A caller that knows which incoming keys already exist can pass them as ``matched_keys``. If
        that set is small, the existing rows need no shuffle, however many rows are inserted.
        """

        def apply_upsert(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
            keys_to_replace = changes if matched_keys is None else matched_keys
            return existing_df.join(
                keys_to_replace, list(key_columns), "left_anti"
            ).unionByName(changes)

        self.merge(table, df, apply_upsert)

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: MergeFunction,
        change_id: str | None = None,
    ) -> None:
        """Rewrite only the partitions affected by ``changes`` or by pending change sets.

        The merged rows are staged before they overwrite the table, so the next merge can
        complete an interrupted one. Repeating the latest ``change_id`` is a no-op.
        """
        if table.partitioning is None:
            raise ValueError(f"Table {table.name} has no partitions to merge into.")
        self._claim(table)
        marker = f"_change_{quote(change_id or uuid.uuid4().hex, safe='')}"

        def write_first_version(staging_path: str) -> None:
            _build_writer(table, merge_fn(self.read(table), changes)).parquet(
                staging_path
            )
            self.files.touch(f"{staging_path}/{_LAST_MERGE_PATH}/{marker}")
            self.files.touch(f"{staging_path}/{_LAST_MERGE_PATH}/_applied")

        if self.files.publish_once(self.path(table), write_first_version):
            return
        merge_path = f"{self.path(table)}/{_LAST_MERGE_PATH}"
        with self.frozen(table):
            if self.files.exists(f"{merge_path}/{marker}") and self.files.exists(
                f"{merge_path}/_applied"
            ):
                return
            with cached(changes):
                all_changes = changes.unionByName(
                    self._waiting_rows(table), allowMissingColumns=True
                )
                existing_df = self._with_changes(table).filter(
                    build_partition_filter(table, all_changes)
                )
                merged_df = merge_fn(existing_df.select(table.columns), changes)
                _conform_to_schema(table, merged_df).write.mode("overwrite").parquet(
                    merge_path
                )
            self.files.touch(f"{merge_path}/{marker}")
            self.files.touch(f"{merge_path}/_pending")
            self.finish_merge(table)

    def finish_merge(self, table: Table) -> None:
        """Apply the latest merge if it was staged but not fully written to the table."""
        merge_path = f"{self.path(table)}/{_LAST_MERGE_PATH}"
        with self._lock(table):
            if self.files.exists(f"{merge_path}/_pending"):
                writer = _build_writer(
                    table,
                    self._parquet(merge_path, table.schema),
                    whole=table.regrouped,
                )
                writer.option("partitionOverwriteMode", "dynamic")
                writer.mode("overwrite").parquet(self.path(table))
                self._retire_waiting(table)
                self.files.rename(f"{merge_path}/_pending", f"{merge_path}/_applied")

    @contextmanager
    def frozen(self, table: Table) -> Iterator[None]:
        """Lock the table so this store's merges cannot replace files while the block reads them."""
        with self._lock(table):
            self.finish_merge(table)
            yield

    def mark(self, job_name: str) -> int | None:
        """Return the job's high-water mark, or None if it has not recorded one."""
        return max(
            map(int, self.files.names(f"{self.root}/_marks/{job_name}")), default=None
        )

    def raise_mark(self, job_name: str, value: int) -> None:
        """Advance the job's high-water mark to ``value``; it never moves backwards."""
        mark_dir = f"{self.root}/_marks/{job_name}"
        current_mark = self.mark(job_name)
        if current_mark is None:
            self.files.touch(f"{mark_dir}/{value}")
        elif current_mark < value:
            self.files.rename(f"{mark_dir}/{current_mark}", f"{mark_dir}/{value}")

    def _parquet(self, path: str, schema: str) -> DataFrame:
        fields = StructType.fromDDL(schema)
        if self.files.exists(path):
            return self.spark.read.schema(fields).parquet(path).select(fields.names)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in fields
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def _with_changes(self, table: Table) -> DataFrame:
        """Read the base table and merge in changes that are committed but not yet applied."""
        base_df = self._parquet(self.path(table), table.scan_schema)
        merge_path = f"{self.path(table)}/{_LAST_MERGE_PATH}"
        if self.files.exists(f"{merge_path}/_pending"):
            merged_df = self._parquet(merge_path, table.schema)
            is_affected = build_partition_filter(table, merged_df)
        elif self._waiting(table):
            changes = self._waiting_rows(table)
            is_affected = (
                build_partition_filter(table, changes) if table.fold else F.lit(False)
            )
            affected_df = base_df.filter(is_affected).select(
                *table.columns, F.lit("").alias("change")
            )
            merged_df = table.folded(affected_df.union(changes))
        else:
            return base_df
        partitioning = table.partitioning
        return base_df.filter(~is_affected).union(
            merged_df.withColumn(partitioning.column, partitioning.value())
        )

    def _waiting(self, table: Table) -> list[str]:
        return self.files.names(f"{self.path(table)}/{_PENDING_PATH}")

    def _waiting_rows(self, table: Table) -> DataFrame:
        return self._parquet(
            f"{self.path(table)}/{_PENDING_PATH}", f"{table.schema}, change string"
        )

    def _retire_waiting(self, table: Table) -> None:
        """Clear pending change sets after compaction, archiving those written by earlier runs."""
        if not (pending_entries := self._waiting(table)):
            return
        archive_path = f"{self.path(table)}/{_COMPACTED_PATH}/{pending_entries[-1].partition('_')[2]}"
        self.files.make_folder(archive_path)
        for entry in pending_entries:
            change_path = f"{self.path(table)}/{_PENDING_PATH}/{entry}"
            if not self.files.remove_if_own(change_path):
                self.files.rename(change_path, f"{archive_path}/{entry}")

    def _claim(self, table: Table) -> None:
        """Mark the table as rewritable; raise if it exists but was not created as rewritable."""
        marker_path = f"{self.root}/_rewritable/{table.name}"
        if self.exists(table) and not self.files.exists(marker_path):
            raise FileExistsError(
                f"{self.path(table)} is not a table that this store may rewrite."
            )
        self.files.touch(marker_path)

    def _load_folder(self, table: Table, load_id: str) -> str:
        return f"{self.path(table)}/load={quote(load_id, safe='')}"

    def _lock(self, table: Table) -> threading.RLock:
        return self._locks.setdefault(table.name, threading.RLock())


def build_partition_filter(table: Table, df: DataFrame) -> Column:
    """Build a predicate that selects the table partitions that the rows of ``df`` map to."""
    partitioning = table.partitioning
    # Compare as strings, because a faulty clock can produce a year outside Python's date range.
    partitions_df = (
        df.select(partitioning.value())
        .distinct()
        .toDF("value")
        .selectExpr("string(value)")
    )
    return (
        F.col(partitioning.column)
        .cast("string")
        .isin([row[0] for row in partitions_df.collect()])
    )


def compute_load_id(df: DataFrame, *key_columns: str) -> str:
    """Compute a deterministic load id from the row count and a hash of ``key_columns``."""
    row_count, digest = df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*key_columns)))
    ).first()
    return f"{row_count}-{digest}"


def _filter_by_target(table: Table, sink_df: DataFrame) -> DataFrame:
    return sink_df.filter(F.col("target") == table.name).drop("target")


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Reorder columns to match the table schema; raise if the names or types differ."""
    schema = StructType.fromDDL(table.schema)
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected):
        raise SchemaMismatchError(
            f"Table {table.name} needs {expected}, but got {df.dtypes}."
        )
    return df.select(schema.names)


def _build_writer(table: Table, df: DataFrame, whole: bool = False) -> DataFrameWriter:
    """Build a writer for ``df``; set ``whole`` when it holds complete table partitions.

    Rows that span many partitions are rebalanced, so a small partition gets one file and a large
    one is split across tasks. Other rows are written without a shuffle.
    """
    df = _conform_to_schema(table, df)
    partitioning = table.partitioning
    if partitioning is None:
        return df.write
    output_df = df.withColumn(partitioning.column, partitioning.value())
    if whole and table.sorted_by:
        sort_columns = (partitioning.column, table.sorted_by)
        output_df = output_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    elif whole or table.scattered:
        output_df = output_df.hint("rebalance", partitioning.column)
    return output_df.write.partitionBy(partitioning.column)
