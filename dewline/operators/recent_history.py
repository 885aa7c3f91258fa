"""Build the inputs for the scheduled forecast from recent mart data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.names import FORECAST_TARGET_KEYWORD
from dewline.functions.times import to_plain
from dewline.operators import roles, series
from dewline.operators.mart import site_buckets
from dewline.operators.raw import SENSOR_KEY
from dewline.operators.skew import salted_join
from dewline.session import materialize

# A site is salted across tasks when it exceeds both this sensor count and this share of all sensors.
LARGE_SITE_SENSORS = 32
LARGE_SITE_SHARE = 1 / 10_000


def align_to_site_timeline(recent_mart: DataFrame) -> DataFrame:
    """Return a gap-filled value for every sensor in every bucket of its site's timeline.

    The output is in long format, so sites with different sensors share one schema. Each value is
    forward-filled up to the sensor's next value. The fill ranges are exploded last, so the many
    filled rows are never shuffled or sorted. Values are shuffled once as rows, then joined to
    their site's timeline as arrays.

    The arrays hold at most one element per 15-minute bucket of the extract (2,880 for 30 days).
    """
    timelines = (
        site_buckets(recent_mart)
        .groupBy("site_id")
        .agg(F.sort_array(F.collect_list("bucket_15min")).alias("timeline"))
    )
    reading = F.when(F.col("value").isNotNull(), F.struct("bucket_15min", "value"))
    readings = F.sort_array(F.collect_list(reading))
    sensors = materialize(
        recent_mart.filter(
            F.col("site_id").isNotNull() & F.col("bucket_15min").isNotNull()
        )
        .select(
            *SENSOR_KEY,
            "bucket_15min",
            F.col("avg_value").cast("double").alias("value"),
        )
        .repartition(*SENSOR_KEY)
        .groupBy(*SENSOR_KEY)
        .agg(
            readings["bucket_15min"].alias("buckets"), readings["value"].alias("values")
        )
    )

    # The first value is also backward-filled. A sensor with no values gets one all-null range.
    position = F.get("places", F.col("index"))
    start = F.when(F.col("index") > 0, position).otherwise(0)
    end = F.coalesce(F.get("places", F.col("index") + 1), F.size("timeline"))
    fill_range = F.slice("timeline", start + 1, end - start)
    return (
        _with_timeline_positions(_with_timelines(sensors, timelines))
        .withColumn("latest_ts", to_plain(F.element_at("timeline", -1)))
        .select("*", F.posexplode_outer("values").alias("index", "filled_value"))
        .select("*", F.posexplode(fill_range).alias("step", "bucket_15min"))
        .select(
            "site_id",
            to_plain("bucket_15min").alias("ts"),
            "clean_sensor_name",
            "filled_value",
            position.eqNullSafe(start + F.col("step")).alias("observed"),
            "latest_ts",
        )
    )


def _with_timelines(sensors: DataFrame, timelines: DataFrame) -> DataFrame:
    """Join each sensor to its site's ``timeline``, replicating it across salts for large sites only.

    Each large site has over ``LARGE_SITE_SHARE`` of all sensors, so the list of large sites is
    small enough to broadcast at any scale.
    """
    skew_threshold = max(LARGE_SITE_SENSORS, LARGE_SITE_SHARE * sensors.count())
    large_sites = (
        sensors.groupBy("site_id").count().filter(F.col("count") > skew_threshold)
    )
    salt_source = F.when(F.col("count").isNotNull(), F.col("clean_sensor_name"))
    tagged = sensors.join(F.broadcast(large_sites), "site_id", "left").withColumn(
        "spread_by", salt_source
    )
    return salted_join(tagged, timelines, "spread_by").drop("count", "spread_by")


def _with_timeline_positions(sensors: DataFrame) -> DataFrame:
    """Add ``places``, the indices of a sensor's sorted ``buckets`` in its site's ``timeline``.

    Merging the two arrays once avoids a search per bucket. In the merged array, the sensor's
    buckets are the elements equal to their successor. A bucket's timeline index is its merged
    index minus the number of sensor buckets before it.
    """

    def get_index_if_duplicate(bucket: Column, index: Column) -> Column:
        return F.when(bucket == F.get("merged", index + 1), index)

    merged_indices = F.array_compact(F.transform("merged", get_index_if_duplicate))
    return (
        sensors.withColumn("merged", F.sort_array(F.concat("buckets", "timeline")))
        .withColumn(
            "places",
            F.transform(
                merged_indices, lambda index, num_preceding: index - num_preceding
            ),
        )
        .drop("merged")
    )


def get_timeline_extents(recent_mart: DataFrame) -> DataFrame:
    """Return each site's bucket count and latest bucket across all of its sensors."""
    return (
        site_buckets(recent_mart)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("recent_buckets"),
            to_plain(F.max("bucket_15min")).alias("latest_ts"),
        )
    )


def build_lagged_timelines(recent_mart: DataFrame) -> DataFrame:
    """Build each site's timeline with the gap-filled forecast target and its one-step lag.

    Both columns and ``room_sensor`` are null for sites without a target. The mart is scanned
    twice: once to detect the sensors and once for their values. The result feeds both the
    training set and the readiness check.
    """
    targets = materialize(
        roles.detect_role_sensors(recent_mart, room_sensor=FORECAST_TARGET_KEYWORD)
    )
    site_series = roles.build_site_series(
        recent_mart, targets, {"target_temp": "room_sensor"}
    )
    site_series = series.fill_gaps(
        site_series.join(targets, "site_id"), "site_id", ["target_temp"]
    )
    window = series.time_ordered_window("site_id")
    return site_series.select(
        "site_id",
        "ts",
        "room_sensor",
        "target_temp",
        F.lag("target_temp").over(window).alias("temp_lag_1"),
        F.lead("ts").over(window).isNull().alias("is_latest"),
    )


def build_lagged_targets(recent_mart: DataFrame) -> DataFrame:
    """Return :func:`build_lagged_timelines` rows for sites that have a forecast target."""
    return build_lagged_timelines(recent_mart).dropna(subset="room_sensor")


def build_training_set(recent_mart: DataFrame) -> DataFrame:
    """Return :func:`build_lagged_timelines` rows with no nulls, ignoring non-target sensors."""
    return build_lagged_timelines(recent_mart).dropna()


def check_readiness(timelines: DataFrame) -> DataFrame:
    """Return ``ok`` for each site in :func:`build_lagged_timelines`, or why it cannot be forecast."""
    status = (
        F.when(F.count("room_sensor") == 0, "no_temp_sensor")
        .when(F.count("target_temp") == 0, "no_values")
        .when(F.count("*") < 2, "too_short")
        .otherwise("ok")
    )
    return timelines.groupBy("site_id").agg(
        F.count("*").alias("recent_buckets"),
        F.max("ts").alias("latest_ts"),
        status.alias("status"),
    )


def check_all_sites_readiness(
    locations: DataFrame, mart: DataFrame, recent_mart: DataFrame
) -> DataFrame:
    """Run :func:`check_readiness`, including sites with no recent data or only a location record."""
    location_sites = locations.select("site_id", F.lit(True).alias("listed"))
    mart_sites = mart.select("site_id", F.lit(False).alias("listed"))
    return (
        location_sites.union(mart_sites)
        .groupBy("site_id")
        .agg(F.max("listed").alias("listed"))
        .join(check_readiness(build_lagged_timelines(recent_mart)), "site_id", "left")
        .fillna({"recent_buckets": 0, "status": "no_recent_data"})
    )
