"""Helpers for comparing Spark and DuckDB results."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dewline.sources.dataset import SCHEMAS


def _strip_time_zones(table: pa.Table) -> pa.Table:
    """Drop time zones from timestamps so that they compare equal to naive UTC datetimes."""
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with naive UTC timestamps."""
    return _strip_time_zones(df.toArrow()).to_pandas()


def run_duckdb_query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return _strip_time_zones(connection.sql(sql).to_arrow_table()).to_pandas()


def _sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    """Sort by non-float columns, then rounded floats, so floating-point noise only breaks ties."""
    float_columns = list(df.select_dtypes("float"))
    exact_columns = [name for name in df if name not in float_columns]
    sort_keys = pd.concat(
        [df[exact_columns], df[float_columns].round(6), df[float_columns]],
        axis=1,
        ignore_index=True,
    )
    return df.loc[sort_keys.sort_values(list(sort_keys)).index].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert equal columns, types and rows in any order, with a float tolerance of about 1e-9."""
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=2e-9
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps and ``None`` for null."""
    table = _strip_time_zones(df.select(*columns or df.columns).toArrow())
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(cell is None, cell) for cell in row])
