"""Wide-format DataFrames: one row per site and bucket, one column per sensor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import BUCKET_SECONDS, to_plain
from dewline.operators.mart import MART_KEY, decimals_to_double
from dewline.operators.raw import SENSOR_KEY

CELLS_PER_BLOCK = 2_000_000


def pivot(mart: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Pivot ``sensors`` into columns without filling nulls; count the rest in ``other_sensors``.

    Duplicate rows for a cell fail the query, since deduplicating them would hide a corrupt mart.
    """
    sensor_name = F.col("clean_sensor_name")
    cell_aggs = [
        F.struct(
            F.max(
                F.when(sensor_name == sensor, F.col("avg_value").cast("double"))
            ).alias("value"),
            F.count_if(sensor_name == sensor).alias("rows"),
        ).alias(f"cell_{index}")
        for index, sensor in enumerate(sensors)
    ]
    other_count = F.count_if(~sensor_name.isin(*sensors)).alias("other_sensors")
    buckets = mart.groupBy("site_id", "bucket_15min").agg(*cell_aggs, other_count)

    duplicate_sensor = F.coalesce(
        *(
            F.when(F.col(f"cell_{index}.rows") > 1, sensor)
            for index, sensor in enumerate(sensors)
        ),
        F.lit(None).cast("string"),
    )
    ts = to_plain("bucket_15min")
    error_message = F.format_string(
        "The mart has several rows for sensor %s of site %d at %s",
        duplicate_sensor,
        "site_id",
        ts.cast("string"),
    )
    return buckets.filter(
        F.assert_true(duplicate_sensor.isNull(), error_message).isNull()
    ).select(
        "site_id",
        ts.alias("ts"),
        *(
            F.col(f"cell_{index}.value").alias(sensor)
            for index, sensor in enumerate(sensors)
        ),
        "other_sensors",
    )


def build_site_headers(mart: DataFrame) -> DataFrame:
    """Return each site's sorted sensor names. Sensor names are scoped to their site."""
    sensor_names = F.sort_array(F.collect_list("clean_sensor_name"))
    return (
        mart.select(*SENSOR_KEY)
        .distinct()
        .groupBy("site_id")
        .agg(sensor_names.alias("sensors"))
    )


def build_site_frames(
    mart: DataFrame, headers: DataFrame, cells_per_block: int = CELLS_PER_BLOCK
) -> DataFrame:
    """Build each site's full time series, with ``readings`` in header order and null if missing.

    A ``block`` is a time range holding about ``cells_per_block`` cells of a site, so sites with
    more sensors have more, shorter blocks. Blocks partition the work without affecting the rows.
    """
    sensor_positions = headers.select(
        "site_id",
        F.size("sensors").alias("width"),
        F.posexplode("sensors").alias("position", "clean_sensor_name"),
    )
    block_seconds = BUCKET_SECONDS * F.ceil(cells_per_block / F.col("width"))
    block = F.floor(F.unix_seconds("bucket_15min") / block_seconds).alias("block")
    # Rows are sparse, so densify them by padding with nulls before each cell and after the last.
    cells = F.col("cells")

    def build_null_padding(prev_position: Column, next_position: Column) -> Column:
        return F.array_repeat(
            F.lit(None).cast("double"),
            next_position - F.coalesce(prev_position + 1, F.lit(0)),
        )

    def pad_cell(cell: Column, index: Column) -> Column:
        leading_nulls = build_null_padding(
            F.get(cells, index - 1)["position"], cell["position"]
        )
        return F.concat(leading_nulls, F.array(cell["avg_value"]))

    trailing_nulls = build_null_padding(
        F.element_at(cells, -1)["position"], F.col("width")
    )
    readings = F.concat(F.flatten(F.transform(cells, pad_cell)), trailing_nulls).alias(
        "readings"
    )
    return (
        decimals_to_double(mart.select(*MART_KEY, "avg_value"))
        .join(sensor_positions, list(SENSOR_KEY))
        .groupBy("site_id", "bucket_15min", "width")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "avg_value"))).alias(
                "cells"
            )
        )
        .select("site_id", block, to_plain("bucket_15min").alias("ts"), readings)
    )
