"""Monthly forecasts per meter and their spread over days and hours.

The statistical forecast is the default method. It reads only the last three
observed months of each meter, so every window here runs over ``monthly_totals``
(a few dozen rows per meter). Days and hours are generated with ``explode`` after
the per-meter day-of-month factors are attached, so the only growth is the
output itself (at most 31 x 24 rows per meter and horizon).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions import standard_normal
from verdant.operators.readings import day_totals

# Forecast constants: weights of the three latest months (oldest first), the trend
# weight, the clip band around the latest month, the damping of the second month,
# and the confidence values of each path.
WEIGHTS = (0.5, 0.3, 0.2)
TREND_WEIGHT = 0.7
CLIP_LOW, CLIP_HIGH = 0.7, 1.3
SECOND_MONTH_DAMPING = 0.7
STATISTICAL_CONFIDENCE = 0.75
SECOND_MONTH_CONFIDENCE_FACTOR = 0.80
STATISTICAL_METHOD = "Statistical method"

# Day and hour shape of a forecast month: weekend days 1.1, weekdays 0.95; hours
# 6-9 and 18-22 at 1.4, 23 and 0-5 at 0.3, 10-17 at 1.0 (not normalised).
WEEKEND_FACTOR, WEEKDAY_FACTOR = 1.1, 0.95
PEAK_HOURS_FACTOR, NIGHT_HOURS_FACTOR, DAY_HOURS_FACTOR = 1.4, 0.3, 1.0
MIN_READINGS_FOR_DAY_FACTORS = 30

# Optional noise (off unless a seed is given): the statistical forecast adds
# N(0, 0.05 s), s the population deviation of the last six months; daily values
# are scaled by N(1, 0.03) at horizon 1 and N(1, 0.05) at horizon 2.
FORECAST_NOISE_SHARE = 0.05
DAILY_NOISE_BY_HORIZON = {1: 0.03, 2: 0.05}


def recent_months(monthly: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` latest observed months per meter; recency 1 is the latest."""
    w = Window.partitionBy("meter_id").orderBy(F.col("month_start").desc())
    return (
        monthly.withColumn("recency", F.row_number().over(w).cast("int"))
        .where(F.col("recency") <= k)
        .select("meter_id", "recency", "month_start", "total")
    )


def history_eligibility(monthly: DataFrame) -> DataFrame:
    """Observed months per meter and whether each forecast and training may use it."""
    n = F.count(F.lit(1))
    return monthly.groupBy("meter_id").agg(
        n.alias("months"),
        (n >= 2).alias("next_month_ok"),
        (n >= 3).alias("month_after_next_ok"),
        (n >= 6).alias("train_ok"),
    )


def _weighted(n: Column, a: Column, b: Column, c: Column) -> Column:
    """Next month from the latest three months, ``c`` the latest; the mean of two where only two are known."""
    wa, wb, wc = WEIGHTS
    trend = F.lit(TREND_WEIGHT) * (c - a) / 2
    return F.when(n >= 3, F.lit(wa) * a + F.lit(wb) * b + F.lit(wc) * c + trend).otherwise((b + c) / 2)


def _clipped(raw: Column, latest: Column) -> Column:
    return F.least(F.greatest(raw, F.lit(CLIP_LOW) * latest), F.lit(CLIP_HIGH) * latest)


def _statistical(monthly: DataFrame, noise_seed: int | None = None) -> DataFrame:
    """Per meter with 2+ months: n, last_month, a, b, c (c latest), raw and clipped value.

    With ``noise_seed``, N(0, 0.05 s) is added to the raw value before clipping,
    s being the population deviation of the last six months; the noise depends
    only on the seed, the meter and the month.
    """
    p = Window.partitionBy("meter_id")
    ranked = monthly.withColumns(
        {
            "_n": F.count(F.lit(1)).over(p),
            "_r": F.row_number().over(p.orderBy(F.col("month_start").desc())),
        }
    ).where(F.col("_r") <= 6)
    last3 = ranked.groupBy("meter_id").agg(
        F.max("_n").alias("n"),
        F.max("month_start").alias("last_month"),
        F.max(F.when(F.col("_r") == 1, F.col("total"))).alias("c"),
        F.max(F.when(F.col("_r") == 2, F.col("total"))).alias("b"),
        F.max(F.when(F.col("_r") == 3, F.col("total"))).alias("a"),
        F.stddev_pop("total").alias("_recent_sd"),
    )
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    raw = _weighted(F.col("n"), a, b, c)
    if noise_seed is not None:
        noise = standard_normal(noise_seed, F.col("meter_id"), F.col("last_month"))
        raw = raw + noise * F.lit(FORECAST_NOISE_SHARE) * F.col("_recent_sd")
    value = _clipped(F.col("raw"), c)
    return (
        last3.where(F.col("n") >= 2)
        .withColumn("raw", raw)
        .withColumn("value", value)
        .withColumn("last", c)
        .drop("_recent_sd")
    )


def statistical_forecast(monthly: DataFrame) -> DataFrame:
    """Weighted-trend forecast of next month's total, clipped to 70-130% of the latest month."""
    return _statistical(monthly).select(
        "meter_id",
        "raw",
        "value",
        "last",
        F.lit(STATISTICAL_CONFIDENCE).alias("confidence"),
        F.lit(STATISTICAL_METHOD).alias("method"),
    )


def forecasts(monthly: DataFrame, noise_seed: int | None = None) -> DataFrame:
    """Both horizons without a model: horizon 1 (2+ months) and horizon 2 (3+ months).

    Columns: meter_id, horizon, target_month, value, last, confidence, method.
    """
    stat = _statistical(monthly, noise_seed)
    first = stat.select(
        "meter_id",
        F.lit(1).alias("horizon"),
        F.add_months("last_month", 1).alias("target_month"),
        "value",
        "last",
        F.lit(STATISTICAL_CONFIDENCE).alias("confidence"),
        F.lit(STATISTICAL_METHOD).alias("method"),
    )
    second = stat.where(F.col("n") >= 3).select(
        "meter_id",
        F.lit(2).alias("horizon"),
        F.add_months("last_month", 2).alias("target_month"),
        (F.col("last") + F.lit(SECOND_MONTH_DAMPING) * (F.col("value") - F.col("last"))).alias("value"),
        "last",
        F.lit(STATISTICAL_CONFIDENCE * SECOND_MONTH_CONFIDENCE_FACTOR).alias("confidence"),
        F.lit(STATISTICAL_METHOD).alias("method"),
    )
    return first.unionByName(second)


def next_month_forecast(monthly: DataFrame) -> DataFrame:
    """Forecast for the month after each meter's latest reading, with percent change."""
    h1 = forecasts(monthly).where(F.col("horizon") == 1)
    change = F.when(F.col("last") == 0, F.lit(0.0)).otherwise(
        (F.col("value") - F.col("last")) / F.col("last") * 100
    )
    return h1.select(
        "meter_id", "target_month", "value", "last", change.alias("change_pct"), "confidence", "method"
    )


def month_after_next_forecast(monthly: DataFrame) -> DataFrame:
    """Forecast two months after the latest reading, damping the statistical forecast."""
    return forecasts(monthly).where(F.col("horizon") == 2).select(
        "meter_id", "target_month", "value", "last", "confidence", "method"
    )


def actual_and_forecast(monthly: DataFrame, fc: DataFrame | None = None) -> DataFrame:
    """Monthly history (horizon 0) with the forecast months appended and flagged."""
    fc = forecasts(monthly) if fc is None else fc
    actual = monthly.select(
        "meter_id", "month_start", "total", F.lit(False).alias("is_forecast"), F.lit(0).alias("horizon")
    )
    ahead = fc.select(
        "meter_id",
        F.col("target_month").alias("month_start"),
        F.col("value").alias("total"),
        F.lit(True).alias("is_forecast"),
        "horizon",
    )
    return actual.unionByName(ahead)


def day_factor_arrays(valid: DataFrame) -> DataFrame:
    """Per meter, ``factors``: 31 day-of-month factors (index day - 1).

    A factor is the mean reading of that day number over the unweighted mean of
    all observed day means; 1 for unseen days, for meters with 30 readings or
    fewer, and when that mean is 0.
    """
    return day_factor_arrays_from_days(day_totals(valid))


def day_factor_arrays_from_days(days: DataFrame) -> DataFrame:
    """``day_factor_arrays`` computed from per-date sums and counts (``readings.day_totals``)."""
    per_day = days.groupBy("meter_id", F.dayofmonth("date").alias("day")).agg(
        (F.sum("day_sum") / F.sum("day_readings")).alias("day_mean"),
        F.sum("day_readings").alias("n_day"),
    )
    per_meter = per_day.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "day_mean"))).alias("_means"),
        F.avg("day_mean").alias("_m"),
        F.sum("n_day").alias("_n"),
    )
    usable = (F.col("_n") > MIN_READINGS_FOR_DAY_FACTORS) & (F.col("_m") != 0)
    factors = F.transform(
        F.sequence(F.lit(1), F.lit(31)),
        lambda d: F.when(
            usable & F.try_element_at(F.col("_means"), d).isNotNull(),
            F.try_element_at(F.col("_means"), d) / F.col("_m"),
        ).otherwise(F.lit(1.0)),
    )
    return per_meter.select("meter_id", factors.alias("factors"))


def day_of_month_factors(valid: DataFrame) -> DataFrame:
    """31 rows per meter: ``day`` 1-31 and its ``factor``."""
    return day_factor_arrays(valid).select(
        "meter_id", F.posexplode("factors").alias("_pos", "factor")
    ).select("meter_id", (F.col("_pos") + 1).cast("int").alias("day"), "factor")


def spread_daily(fc: DataFrame, factors: DataFrame, noise_seed: int | None = None) -> DataFrame:
    """Daily values with the forecast's confidence and method carried along.

    With ``noise_seed`` each day is scaled by N(1, 0.03) at horizon 1 and
    N(1, 0.05) at horizon 2, seeded by meter, horizon and date.
    """
    with_factors = fc.join(factors, "meter_id", "left")
    days = with_factors.withColumn(
        "date", F.explode(F.sequence(F.col("target_month"), F.last_day("target_month")))
    )
    factor = F.coalesce(F.element_at("factors", F.dayofmonth("date")), F.lit(1.0))
    week = F.when(F.weekday("date") >= 5, F.lit(WEEKEND_FACTOR)).otherwise(F.lit(WEEKDAY_FACTOR))
    spread = F.col("value") / F.dayofmonth(F.last_day("target_month")) * factor * week
    if noise_seed is not None:
        sigma = F.when(F.col("horizon") == 1, F.lit(DAILY_NOISE_BY_HORIZON[1])).otherwise(
            F.lit(DAILY_NOISE_BY_HORIZON[2])
        )
        z = standard_normal(noise_seed, F.col("meter_id"), F.col("horizon"), F.col("date"))
        spread = spread * (F.lit(1.0) + sigma * z)
    value = F.greatest(F.lit(0.0), spread)
    return days.select(
        "meter_id", "horizon", "target_month", "date", value.alias("value"), "confidence", "method"
    )


def daily_forecast(fc: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per date of each forecast's target month: forecast spread by day and weekend factors."""
    return spread_daily(fc, day_factor_arrays(valid)).select("meter_id", "horizon", "target_month", "date", "value")


def hour_factor(hour):
    return (
        F.when(hour.between(6, 9) | hour.between(18, 22), F.lit(PEAK_HOURS_FACTOR))
        .when((hour == 23) | (hour <= 5), F.lit(NIGHT_HOURS_FACTOR))
        .otherwise(F.lit(DAY_HOURS_FACTOR))
    )


def hourly_forecast(daily: DataFrame) -> DataFrame:
    """24 rows per daily forecast; hours weighted morning/evening 1.4, night 0.3, day 1.0."""
    hours = daily.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hours.select(
        "meter_id",
        "horizon",
        F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz")).alias("ts"),
        (F.col("value") / 24 * hour_factor(F.col("hour"))).alias("value"),
    )


def forecast_summary(daily_with_meta: DataFrame) -> DataFrame:
    """Per meter and horizon: month total and average of daily values, days, hours, confidence, method."""
    return daily_with_meta.groupBy("meter_id", "horizon", "target_month", "confidence", "method").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).cast("int").alias("days")
    ).select(
        "meter_id",
        "horizon",
        "target_month",
        "total",
        (F.col("total") / F.col("days")).alias("daily_avg"),
        "days",
        (F.col("days") * 24).cast("int").alias("hours"),
        "confidence",
        "method",
    )


def forecast_band(fc: DataFrame) -> DataFrame:
    """A heuristic band: value +/- value * (1 - confidence rounded to a percent) / 2."""
    c = F.round(F.col("confidence") * 100) / 100
    half = F.col("value") * (1 - c) * 0.5
    return fc.select(
        "meter_id",
        "horizon",
        "target_month",
        "value",
        (F.col("value") - half).alias("lower"),
        (F.col("value") + half).alias("upper"),
    )


def trend_residuals(monthly: DataFrame, fc: DataFrame) -> DataFrame:
    """Least-squares line over each meter's monthly totals (index 0..n-1) with residuals.

    Month rows carry horizon 0; each forecast adds a row at index n.
    """
    w = Window.partitionBy("meter_id").orderBy("month_start")
    indexed = monthly.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    fit = (
        indexed.groupBy("meter_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope("total", "idx").alias("slope"),
            F.regr_intercept("total", "idx").alias("intercept"),
        )
        .where(F.col("n") >= 2)
    )

    def line(x):
        return F.col("intercept") + F.col("slope") * x

    months = indexed.join(fit, "meter_id").select(
        "meter_id",
        F.lit(0).alias("horizon"),
        "idx",
        "month_start",
        "total",
        line(F.col("idx")).alias("fitted"),
        (F.col("total") - line(F.col("idx"))).alias("residual"),
        "slope",
        "intercept",
    )
    ahead = fit.join(fc, "meter_id").select(
        "meter_id",
        "horizon",
        F.col("n").cast("int").alias("idx"),
        F.col("target_month").alias("month_start"),
        F.col("value").alias("total"),
        line(F.col("n")).alias("fitted"),
        (F.col("value") - line(F.col("n"))).alias("residual"),
        "slope",
        "intercept",
    )
    return months.unionByName(ahead)


def backtest_forecasts(monthly: DataFrame) -> DataFrame:
    """Every forecast that each meter's history can test, beside the total that came true.

    Each observed month is an origin from which only totals up to it are known. One row per
    meter, origin and horizon whose target month was observed: origin_total, value, confidence, actual.
    """
    w = Window.partitionBy("meter_id").orderBy("month_start")
    ahead = F.struct("month_start", "total")
    known = monthly.select(
        "meter_id",
        F.col("month_start").alias("origin"),
        F.col("total").alias("origin_total"),
        F.row_number().over(w).alias("_n"),
        F.lag("total", 1).over(w).alias("_b"),
        F.lag("total", 2).over(w).alias("_a"),
        F.array(F.lead(ahead, 1).over(w), F.lead(ahead, 2).over(w)).alias("_ahead"),
    ).where(F.col("_n") >= 2)
    c = F.col("origin_total")
    first = known.withColumn("_next", _clipped(_weighted(F.col("_n"), F.col("_a"), F.col("_b"), c), c))
    one = F.struct(F.lit(1).alias("horizon"), F.col("_next").alias("value"), F.lit(STATISTICAL_CONFIDENCE).alias("confidence"))
    two = F.struct(
        F.lit(2).alias("horizon"),
        (c + F.lit(SECOND_MONTH_DAMPING) * (F.col("_next") - c)).alias("value"),
        F.lit(STATISTICAL_CONFIDENCE * SECOND_MONTH_CONFIDENCE_FACTOR).alias("confidence"),
    )
    made = first.select(
        "meter_id", "origin", "origin_total", "_ahead", F.inline(F.when(F.col("_n") >= 3, F.array(one, two)).otherwise(F.array(one)))
    ).withColumn("target_month", F.add_months("origin", F.col("horizon")))
    hit = F.filter("_ahead", lambda m: m["month_start"] == F.col("target_month"))
    return made.withColumn("_hit", F.get(hit, F.lit(0))).where(F.col("_hit").isNotNull()).select(
        "meter_id", "horizon", "origin", "target_month", "origin_total", "value", "confidence", F.col("_hit.total").alias("actual")
    )


def backtest_summary(tested: DataFrame) -> DataFrame:
    """Per meter and horizon, how far the tested forecasts were off, and how far repeating the latest month was."""
    keys = ["meter_id", "horizon"]
    error, actual = F.col("value") - F.col("actual"), F.col("actual")
    half = F.col("value") * (1 - F.round(F.col("confidence") * 100) / 100) * 0.5
    inside = (F.col("value") - half <= actual) & (actual <= F.col("value") + half)
    return tested.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tests"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("origin_total") - actual)).alias("naive_mae"),
        F.avg(F.when(actual != 0, F.abs(error / F.nullif(actual, F.lit(0.0))) * 100)).alias("mape"),
        F.avg(inside.cast("double")).alias("in_band"),
    )
