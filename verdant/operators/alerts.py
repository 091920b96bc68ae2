"""Leak alerts over monthly totals.

All windows here run over ``monthly_totals``: one row per meter and month, so a
window partitioned by meter holds at most a few dozen rows whatever the raw size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPIKE_RATIO = 1.5
PATTERN_DEVIATIONS = 2.0
PATTERN_MIN_MONTHS = 3
PATTERN_MIN_QUALIFYING = 2


def _by_month():
    return Window.partitionBy("meter_id").orderBy("month_start")


def spike_alerts(monthly: DataFrame, ratio: float = SPIKE_RATIO) -> DataFrame:
    """Months whose total is strictly above ``ratio`` times the previous observed month.

    Gaps are skipped, not filled. ``change_pct`` is null when the previous total is 0.
    """
    w = _by_month()
    with_prev = monthly.select(
        "meter_id",
        "month_start",
        "total",
        F.lag("month_start").over(w).alias("prev_month_start"),
        F.lag("total").over(w).alias("prev_total"),
    )
    return with_prev.where(
        F.col("prev_total").isNotNull() & (F.col("total") > F.lit(ratio) * F.col("prev_total"))
    ).withColumn(
        "change_pct",
        F.when(
            F.col("prev_total") != 0,
            (F.col("total") / F.col("prev_total") - 1) * 100,
        ),
    )


def high_usage_alerts(
    monthly: DataFrame,
    deviations: float = PATTERN_DEVIATIONS,
    min_months: int = PATTERN_MIN_MONTHS,
    min_qualifying: int = PATTERN_MIN_QUALIFYING,
) -> DataFrame:
    """One row per meter whose totals exceed mean + k population deviations at least twice."""
    p = Window.partitionBy("meter_id")
    stats = monthly.select(
        "meter_id",
        "month_start",
        "total",
        F.count(F.lit(1)).over(p).alias("_n"),
        (F.avg("total").over(p) + F.lit(deviations) * F.stddev_pop("total").over(p)).alias("threshold"),
    )
    flagged = stats.where(F.col("_n") >= min_months).groupBy("meter_id").agg(
        F.sort_array(
            F.collect_list(F.when(F.col("total") > F.col("threshold"), F.col("month_start")))
        ).alias("months"),
        F.first("threshold").alias("threshold"),
    )
    return flagged.where(F.size("months") >= min_qualifying)


def leakage_alerts(monthly: DataFrame) -> DataFrame:
    """Spike alerts in month order, then the high usage pattern alert, numbered per meter."""
    spikes = spike_alerts(monthly).select(
        "meter_id",
        F.lit(0).alias("_kind"),
        F.lit("Sudden Spike").alias("alert_type"),
        F.col("month_start").alias("month"),
        F.lit(None).cast("array<date>").alias("months"),
        "change_pct",
    )
    pattern = high_usage_alerts(monthly).select(
        "meter_id",
        F.lit(1).alias("_kind"),
        F.lit("High Usage Pattern").alias("alert_type"),
        F.lit(None).cast("date").alias("month"),
        "months",
        F.lit(None).cast("double").alias("change_pct"),
    )
    w = Window.partitionBy("meter_id").orderBy("_kind", "month")
    return spikes.unionByName(pattern).select(
        "meter_id",
        F.row_number().over(w).cast("int").alias("seq"),
        "alert_type",
        "month",
        "months",
        "change_pct",
    )


def alert_status(monthly: DataFrame) -> DataFrame:
    """Alert count and label per meter with readings: ``All Clear``, ``1 Alert``, ``n Alerts``."""
    counts = leakage_alerts(monthly).groupBy("meter_id").agg(F.count(F.lit(1)).alias("_alerts"))
    meters = monthly.select("meter_id").distinct()
    n = F.coalesce(F.col("_alerts"), F.lit(0)).cast("bigint")
    return meters.join(counts, "meter_id", "left").select(
        "meter_id",
        n.alias("alert_count"),
        F.when(n == 0, F.lit("All Clear"))
        .when(n == 1, F.lit("1 Alert"))
        .otherwise(F.concat(n.cast("string"), F.lit(" Alerts")))
        .alias("status"),
    )


SAME_TOTAL = 1e-9  # totals closer than this share of the threshold count as equal to it


def anomaly_days(days: DataFrame) -> DataFrame:
    """Dates whose total lies above the 95th percentile of the meter's daily totals, with its median as ``usual``.

    ``days`` is ``readings.day_totals``. Both percentiles are totals of observed dates, so a meter
    with fewer than 20 dates, or with all days alike, has no such date.
    """
    totals = days.select("meter_id", "date", F.col("day_sum").alias("total"))
    limits = totals.groupBy("meter_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total)").alias("usual"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY total)").alias("threshold"),
    )
    above = F.col("total") - F.col("threshold") > F.lit(SAME_TOTAL) * F.abs("threshold")
    return totals.join(limits, "meter_id").where(above).select("meter_id", "date", "total", "usual", "threshold")
