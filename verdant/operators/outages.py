"""Silences of devices: stretches of more than a week between one reading and the next.

Readings are first summed up as spans: the first and last reading of a device in each
seven-day slot. No silence fits into a slot, so spans hold all that silences depend on, and
a busy device has one row a week. Spans of any batches, in any order, merge into those of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENCE_DAYS = 7
_DAY = 86_400_000_000  # microseconds


def active_spans(readings: DataFrame) -> DataFrame:
    """``device_id, first_ts, last_ts`` for each device and slot with readings; readings without a device are left out."""
    slot = F.floor(F.unix_micros("ts") / F.lit(SILENCE_DAYS * _DAY))
    spans = readings.where(F.col("device_id").isNotNull()).groupBy("device_id", slot.alias("slot"))
    return spans.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).drop("slot")


def _days_between(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(_DAY)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Spans of a device that no silence parts become one."""
    by_time = Window.partitionBy("device_id").orderBy("first_ts", "last_ts")
    last_before = F.max("last_ts").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    parted = F.coalesce(_days_between(last_before, F.col("first_ts")) > SILENCE_DAYS, F.lit(False))
    numbered = spans.withColumn("parted", parted).withColumn("span", F.count_if("parted").over(by_time))
    return numbered.groupBy("device_id", "span").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).drop("span")


def silences(spans: DataFrame, now_micros: int) -> DataFrame:
    """``device_id, silent_from, silent_until, days`` between merged spans, and after the last one up to now.

    A silence that lasts has no end, and its days count up to now.
    """
    following = F.lead("first_ts").over(Window.partitionBy("device_id").orderBy("first_ts"))
    found = spans.select("device_id", F.col("last_ts").alias("silent_from"), following.alias("silent_until"))
    until = F.coalesce("silent_until", F.timestamp_micros(F.lit(now_micros)))
    return found.withColumn("days", _days_between(F.col("silent_from"), until)).where(F.col("days") > SILENCE_DAYS)
