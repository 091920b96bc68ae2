"""Sensor dashboard views over accepted readings.

A device (or the group of readings without a device) may send a large share of
all posts. The newest-ten view uses a ranking window with a limit, which Spark
plans as ``WindowGroupLimit``: each task keeps only ten rows per device before
the shuffle. The snapshot uses ``max_by``, a partial aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions import utc_date
from verdant.operators.ranking import sequence_number

CARBON_INDEX_FACTOR = 0.7
CARBON_INDEX_MEASURES = ["air_quality", "weight", "energy", "flow_rate"]
DASHBOARD_SIZE = 10


def carbon_index():
    """0.7 x (air quality + weight + energy + flow rate), missing measures as 0.

    It mixes units, so it is an index and not a mass.
    """
    total = None
    for m in CARBON_INDEX_MEASURES:
        part = F.coalesce(F.col(m), F.lit(0.0))
        total = part if total is None else total + part
    return F.lit(CARBON_INDEX_FACTOR) * total


def sensor_footprint(readings: DataFrame) -> DataFrame:
    """Carbon index per reading."""
    return readings.select("reading_id", "device_id", "ts", carbon_index().alias("carbon_index"))


def sensor_history(readings: DataFrame) -> DataFrame:
    """All readings numbered newest first (``seq``), ties to the higher reading id.

    Numbering runs over range partitions of event time, so no task sorts the whole table.
    """
    numbered = sequence_number(
        readings.select("reading_id", "device_id", "ts"),
        order=[F.col("ts").desc(), F.col("reading_id").desc()],
    )
    return numbered.select("seq", "reading_id", "device_id", "ts")


_DASHBOARD_COLUMNS = ["temperature", "humidity", "air_quality", "weight"]


def top_per_device(rows: DataFrame, k: int = DASHBOARD_SIZE) -> DataFrame:
    """The ``k`` rows of each device with the latest ``ts`` (ties to the higher reading id), ranked."""
    w = Window.partitionBy("device_id").orderBy(F.col("ts").desc(), F.col("reading_id").desc())
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


DASHBOARD_COLUMNS = ["device_id", "rank", "reading_id", "ts", *_DASHBOARD_COLUMNS, "carbon_index"]


def recent_sensor_readings(readings: DataFrame, k: int = DASHBOARD_SIZE) -> DataFrame:
    """The ``k`` newest readings of each device by event time; rank 1 is the newest."""
    rows = readings.select("device_id", "reading_id", "ts", *_DASHBOARD_COLUMNS, carbon_index().alias("carbon_index"))
    return top_per_device(rows, k).select(*DASHBOARD_COLUMNS)


def latest_sensor_snapshot(readings: DataFrame) -> DataFrame:
    """The newest reading of each device, its measures returned as they are."""
    latest = F.max_by(
        F.struct("reading_id", "ts", *_DASHBOARD_COLUMNS, carbon_index().alias("carbon_index")),
        F.struct("ts", "reading_id"),
    )
    return readings.groupBy("device_id").agg(latest.alias("_r")).select("device_id", "_r.*")


def approx_active_devices(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting devices per UTC day (HyperLogLog++, mergeable)."""
    return (
        readings.where(F.col("device_id").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("day"))
        .agg(F.approx_count_distinct("device_id", rsd).alias("approx_devices"))
    )


PROFILE_MEASURES = [
    "temperature",
    "humidity",
    "air_quality",
    "weight",
    "voltage",
    "current",
    "power",
    "energy",
    "flow_rate",
]


def device_daily_profile(readings: DataFrame) -> DataFrame:
    """Per device (no device is one group) and UTC day: readings, and mean and maximum of each measure."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in PROFILE_MEASURES:
        aggs.append(F.avg(m).alias(f"{m}_mean"))
        aggs.append(F.max(m).alias(f"{m}_max"))
    return readings.groupBy("device_id", utc_date(F.col("ts")).alias("day")).agg(*aggs)


SKETCH_SIZE = 13  # registers as a power of two: a standard error of 1.15 %


def day_sketches(readings: DataFrame) -> DataFrame:
    """``day`` and ``sketch``, a mergeable summary of the devices with a reading on that UTC date."""
    known = readings.where(F.col("device_id").isNotNull())
    return known.groupBy(utc_date(F.col("ts")).alias("day")).agg(F.hll_sketch_agg("device_id", F.lit(SKETCH_SIZE)).alias("sketch"))


def devices_between(sketches: DataFrame, first_day: date, last_day: date) -> int:
    """About how many devices sent a reading from ``first_day`` to ``last_day``, both included."""
    chosen = sketches.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0


def rolling_active_devices(sketches: DataFrame) -> DataFrame:
    """For each day with readings, about how many devices were active in the 7 and in the 30 days that end with it."""
    ahead = sketches.select(F.col("day").alias("seen"), "sketch", F.explode(F.sequence(F.lit(0), F.lit(29))).alias("ahead"))
    reached = ahead.withColumn("day", F.date_add("seen", F.col("ahead"))).join(sketches.select("day"), "day", "left_semi")
    week = F.hll_union_agg(F.when(F.col("ahead") < 7, F.col("sketch")))
    return reached.groupBy("day").agg(
        F.hll_sketch_estimate(week).alias("active_7d"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_30d")
    )
