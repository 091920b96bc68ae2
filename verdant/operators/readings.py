"""Meter readings: cleaning, calendar parts and the monthly totals that feed alerts and forecasts.

Raw meter rows carry text times and text values. A row is a *valid reading* when
its time parses as a real wall-clock time in an accepted layout and its value is a
finite decimal. Repeated rows are kept: a line sent twice counts twice.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions import calendar_parts, decimal_or_null, month_start, parse_wallclock, select_where
from verdant.operators.ranking import sequence_number


def parse_readings(raw: DataFrame) -> DataFrame:
    """Add parsed ``ts`` and ``consumption`` (null when invalid) to raw meter rows."""
    return raw.withColumns(
        {
            "ts": parse_wallclock(F.col("reading_time")),
            "consumption": decimal_or_null(F.col("kiloliters")),
        }
    )


def clean_readings(raw: DataFrame, with_upload: bool = True) -> DataFrame:
    """Valid readings: ``meter_id, ts, consumption`` (and ``upload_id``); invalid rows dropped.

    Views that do not need the load batch pass ``with_upload=False`` so the scan
    does not read that column.
    """
    columns = [
        F.col("meter_id"),
        parse_wallclock(F.col("reading_time")).alias("ts"),
        decimal_or_null(F.col("kiloliters")).alias("consumption"),
    ]
    if with_upload:
        columns.append(F.col("upload_id"))
    return select_where(raw, columns, F.col("ts").isNotNull() & F.col("consumption").isNotNull())


def calendar_features(valid: DataFrame) -> DataFrame:
    """Valid readings with date, hour, month, year and weekday (Monday 0) of ``ts``."""
    return valid.select("meter_id", "ts", "consumption").withColumns(calendar_parts(F.col("ts")))


def monthly_totals(valid: DataFrame) -> DataFrame:
    """Sum and count of readings per meter and observed calendar month; gaps stay gaps."""
    return valid.groupBy("meter_id", month_start(F.col("ts")).alias("month_start")).agg(
        F.sum("consumption").alias("total"),
        F.count(F.lit(1)).alias("readings"),
    )


def day_totals(valid: DataFrame) -> DataFrame:
    """Sum and count of readings per meter and date: a small base for monthly and day-of-month views."""
    return valid.groupBy("meter_id", F.to_date("ts").alias("date")).agg(
        F.sum("consumption").alias("day_sum"),
        F.count(F.lit(1)).alias("day_readings"),
    )


def monthly_from_days(days: DataFrame) -> DataFrame:
    """Monthly totals rolled up from ``day_totals``."""
    return days.groupBy("meter_id", month_start(F.col("date")).alias("month_start")).agg(
        F.sum("day_sum").alias("total"),
        F.sum("day_readings").alias("readings"),
    )


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows in and kept per load batch; ``warning`` when fewer than half survive."""
    parsed = parse_readings(raw)
    valid = F.col("ts").isNotNull() & F.col("consumption").isNotNull()
    return (
        parsed.groupBy("upload_id")
        .agg(
            F.min("meter_id").alias("_lo"),
            F.max("meter_id").alias("_hi"),
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(valid).alias("rows_kept"),
        )
        .select(
            "upload_id",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("meter_id"),
            "rows_in",
            "rows_kept",
            (F.col("rows_kept") * 2 < F.col("rows_in")).alias("warning"),
        )
    )


def dataset_summary(valid: DataFrame) -> DataFrame:
    """Per meter: reading count, first and last date, total, mean, minimum and maximum."""
    return valid.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
        F.sum("consumption").alias("total"),
        (F.sum("consumption") / F.count(F.lit(1))).alias("mean"),
        F.min("consumption").alias("min_value"),
        F.max("consumption").alias("max_value"),
    )


def ordered_readings(valid: DataFrame) -> DataFrame:
    """Readings of each meter numbered oldest first (``seq``), ties by consumption.

    Numbering runs over range partitions of (meter, time), so a meter with a large
    share of all rows is still sorted by many tasks.
    """
    numbered = sequence_number(
        valid.select("meter_id", "ts", "consumption"),
        order=[F.col("ts").asc(), F.col("consumption").asc()],
        partition_by=["meter_id"],
    )
    return numbered.select("meter_id", "seq", "ts", "consumption")


def parse_month(month: str) -> date:
    """``yyyy-MM`` to the first day of that month; ``ValueError`` for another shape."""
    m = re.fullmatch(r"(\d{4})-(\d{2})", month or "")
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"month must look like yyyy-MM with a month from 01 to 12, got {month!r}")
    return date(int(m.group(1)), int(m.group(2)), 1)


def parse_day(day: str) -> date:
    """``yyyy-MM-dd`` to a date; ``ValueError`` when it names no real date."""
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day or ""):
        raise ValueError(f"date must look like yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(day)


def filter_month(valid: DataFrame, month: str) -> DataFrame:
    """Valid readings whose wall-clock ``ts`` lies in calendar month ``month`` (yyyy-MM)."""
    start = parse_month(month)
    return valid.where(month_start(F.col("ts")) == F.lit(start)).select("meter_id", "ts", "consumption")


def filter_date(valid: DataFrame, day: str) -> DataFrame:
    """Valid readings whose wall-clock ``ts`` falls on ``day`` (yyyy-MM-dd)."""
    d = parse_day(day)
    return valid.where(F.to_date("ts") == F.lit(d)).select("meter_id", "ts", "consumption")
