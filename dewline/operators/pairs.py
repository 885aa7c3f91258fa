"""Join each room's temperature and humidity messages, which its sensors send independently."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.moisture import absolute_humidity
from dewline.functions.times import HOUR, period_start, shift_timestamp
from dewline.operators import messages, raw, roles
from dewline.operators.rooms import SENSOR_ROLES

MAX_EVENT_GAP = timedelta(seconds=60)
MAX_ARRIVAL_GAP = HOUR


def room_readings(topic_df: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return one row per valid message for each room and role its sensor is assigned to."""
    readings = raw.readings(messages.filter_accepted(messages.normalise(topic_df)))
    role_assignments = roles.unpivot_roles(rooms, SENSOR_ROLES, "room_id")
    return readings.join(role_assignments, list(raw.SENSOR_KEY)).select(
        "room_id", "sensor_role", "message_id", "received_at", "event_time", "reading"
    )


def _candidate_time_bins(time_col: str, gap: timedelta) -> Column:
    """Return the two bins of width ``2 * gap`` that cover ``time_col`` +/- ``gap``."""
    return F.array(
        *(
            period_start(shift_timestamp(time_col, offset), 2 * gap)
            for offset in (-gap, gap)
        )
    )


def _is_within_gap(time_col: str, gap: timedelta) -> Column:
    return F.col(f"hum.{time_col}").between(
        shift_timestamp(f"temp.{time_col}", -gap),
        shift_timestamp(f"temp.{time_col}", gap),
    )


def join_temp_and_humidity(temp_df: DataFrame, humidity_df: DataFrame) -> DataFrame:
    """Join temperature readings from ``temp_df`` to humidity readings from ``humidity_df``.

    Readings match when their event times are within a minute and their arrival times are within
    an hour. The join key is the room plus a bin for each timestamp. This limits the candidate
    pairs even if a stuck clock gives all of a sensor's readings the same event time.
    """
    binned_temps = (
        temp_df.filter(F.col("sensor_role") == "temperature")
        .withColumn(
            "event_cell", F.explode(_candidate_time_bins("event_time", MAX_EVENT_GAP))
        )
        .withColumn(
            "arrival_cell",
            F.explode(_candidate_time_bins("received_at", MAX_ARRIVAL_GAP)),
        )
    )
    binned_humidities = humidity_df.filter(
        F.col("sensor_role") == "humidity"
    ).withColumns(
        {
            "event_cell": period_start("event_time", 2 * MAX_EVENT_GAP),
            "arrival_cell": period_start("received_at", 2 * MAX_ARRIVAL_GAP),
        }
    )
    temp = F.col("temp.reading")
    humidity = F.col("hum.reading")
    return (
        binned_temps.alias("temp")
        .join(binned_humidities.alias("hum"), ["room_id", "event_cell", "arrival_cell"])
        .filter(
            _is_within_gap("event_time", MAX_EVENT_GAP)
            & _is_within_gap("received_at", MAX_ARRIVAL_GAP)
        )
        .select(
            "room_id",
            F.col("temp.message_id").alias("temp_message_id"),
            F.col("hum.message_id").alias("hum_message_id"),
            F.greatest("temp.event_time", "hum.event_time").alias("event_time"),
            temp.alias("indoor_temp"),
            humidity.alias("indoor_hum"),
            absolute_humidity(temp, humidity).alias("abs_humidity"),
        )
    )


def find_new_pairs(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the pairs that include at least one reading from ``new_df``."""
    return join_temp_and_humidity(new_df, new_df.unionByName(existing_df)).unionByName(
        join_temp_and_humidity(existing_df, new_df)
    )


def get_match_arrival_bounds(new_df: DataFrame) -> DataFrame:
    """Return the lower and upper ``received_at`` bounds for each reading's possible matches."""
    bounds = [
        shift_timestamp("received_at", offset)
        for offset in (-MAX_ARRIVAL_GAP, MAX_ARRIVAL_GAP)
    ]
    return new_df.select(F.explode(F.array(*bounds)).alias("received_at"))
