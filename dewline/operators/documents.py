"""Strict parsing of schemaless JSON string columns, with a single parse per row."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Generated randomly per process and never persisted, so producers cannot inject it into a payload.
_END_SENTINEL = secrets.token_hex(8)
_QUOTED_OR_ZERO_FRACTION_PATTERN = r'("(?:[^"\\]++|\\.)*+")|\.0(?!\d)'


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into ``document``; null unless the input is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array with a sentinel, which must be parsed as the second element.
    """
    wrapped = F.concat(F.lit("["), F.col(json_col), F.lit(f',"{_END_SENTINEL}"]'))
    starts_with_brace = F.btrim(json_col, F.lit(" \t\r\n")).startswith("{")
    parsed = F.when(starts_with_brace, F.try_parse_json(wrapped))
    is_single_value = F.try_variant_get("document", "$[1]", "string") == _END_SENTINEL
    unvalidated = df.withColumn("document", parsed)
    return unvalidated.withColumn(
        "document", F.when(is_single_value, F.col("document"))
    )


def json_field(path: str, data_type: str = "string") -> Column:
    """Extract the value at a dotted ``path`` of ``document``; null if it is missing or JSON null.

    When extracted as a string, JSON strings are unquoted and other values become compact JSON with
    sorted keys. An empty path selects the whole object.
    """
    return F.try_variant_get("document", f"$[0].{path}" if path else "$[0]", data_type)


def canonical_json_field(path: str) -> Column:
    """Like :func:`json_field`, but also strip the trailing ``.0`` from a number sent as ``1e2``."""
    as_json = F.to_json(json_field(path, "variant"))
    return F.when(as_json.startswith('"'), json_field(path)).otherwise(
        F.regexp_replace(json_field(path), _QUOTED_OR_ZERO_FRACTION_PATTERN, "$1")
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` without changing the data.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse each JSON string several times. It cannot push a filter through a generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        df.columns
    )
