"""CSV export of wide-format data, with a separate header for each site."""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.sources.files import HadoopFileSystem

_SHEET_KEY = ("site_id", "block")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote_csv_field(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_sheets(
    headers_df: DataFrame, readings_df: DataFrame, output_dir: str
) -> None:
    """Write one CSV file per site and time block to a new directory, sorted by timestamp.

    All files for a site share the same header. Spark's CSV writer uses one header for all sites,
    so the lines are built as plain text.

    On a mounted file system, tasks write the files directly. Without its native library, Hadoop
    spawns several processes per file there, which takes far longer than writing a site's few lines.
    """
    header_line = F.concat_ws(
        ",", F.lit("ts"), F.transform("sensors", _quote_csv_field)
    )
    readings_csv = F.array_join(
        F.col("readings").cast("array<string>"), ",", null_replacement=""
    )
    data_line = F.concat_ws(",", F.col("ts").cast("string"), readings_csv)
    lines_df = readings_df.select(
        "site_id", "block", "ts", data_line.alias("line")
    ).unionByName(
        headers_df.select("site_id", "block", header_line.alias("line")),
        allowMissingColumns=True,
    )
    sorted_df = lines_df.repartition(*_SHEET_KEY).sortWithinPartitions(
        *_SHEET_KEY, F.asc_nulls_first("ts")
    )

    fs = HadoopFileSystem(readings_df.sparkSession, output_dir)
    if mounted_dir := fs.mounted_path(output_dir):
        binary_df = sorted_df.select(*_SHEET_KEY, F.col("line").cast("binary"))
        binary_df.mapInArrow(partial(_write_files, mounted_dir), "files bigint").count()
        fs.touch(f"{output_dir}/_SUCCESS")
    else:
        sorted_df.drop("ts").write.partitionBy(*_SHEET_KEY).text(output_dir)


def _iter_sheet_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, bytes]]:
    """Split each sorted batch by partition key and yield each key with its concatenated lines."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[column]).run_ends.to_pylist()
            for column in _SHEET_KEY
        )
        for start, end in pairwise(sorted({0}.union(*run_ends))):
            partition_key = [batch[column][start].as_py() for column in _SHEET_KEY]
            yield partition_key, b"\n".join(
                batch["line"][start:end].to_numpy(False)
            ) + b"\n"


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per partition key, using an atomic rename so task retries are idempotent."""
    file_count = 0
    for partition_key, chunks in groupby(_iter_sheet_chunks(batches), itemgetter(0)):
        site_id, block = (
            _NULL_PARTITION if value is None else value for value in partition_key
        )
        temp_path = Path(
            root, f"site_id={site_id}", f"block={block}", f".{uuid.uuid4().hex}"
        )
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        with temp_path.open("xb") as file:
            file.writelines(chunk for _, chunk in chunks)
        temp_path.replace(temp_path.with_name("part-00000.txt"))
        file_count += 1
    yield pa.record_batch({"files": [file_count]})
