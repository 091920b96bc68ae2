"""Meter jobs: each reads the stored ``meter_readings`` table under ``data_dir`` and returns a DataFrame.

Every job starts from the same cleaning step, so a data team reading any view
sees the same definition of a valid reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import alerts, consumption, forecast, readings, shifts
from verdant.session import shared_dir
from verdant.sources.tables import read_table


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings without the load batch column (the views below never use it)."""
    return readings.clean_readings(raw_readings(spark, data_dir), with_upload=False)


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.monthly_totals(valid_readings(spark, data_dir))


def materialised(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read from there.

    Used for small intermediates (monthly totals, per-day or per-hour sums) that
    several branches of one job read: the raw readings are then scanned and
    parsed once per job instead of once per branch, and lineage is cut.
    """
    shared_dir(spark)
    return df.checkpoint()


def monthly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialised(spark, monthly(spark, data_dir))


def days_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialised(spark, readings.day_totals(valid_readings(spark, data_dir)))


def forecast_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(monthly totals, day-of-month factor arrays), both rolled up from one per-day aggregate."""
    days = days_once(spark, data_dir)
    return readings.monthly_from_days(days), forecast.day_factor_arrays_from_days(days)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with parsed wall-clock time and value, and their load batch."""
    return readings.clean_readings(raw_readings(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with date, hour, month, year and weekday."""
    return readings.calendar_features(valid_readings(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and reading count per meter and observed month."""
    return monthly(spark, data_dir)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and kept per load batch, with a warning below half."""
    return readings.cleaning_report(raw_readings(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter reading count, date range, total, mean, minimum and maximum."""
    return readings.dataset_summary(valid_readings(spark, data_dir))


def ordered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings numbered oldest first within each meter."""
    return readings.ordered_readings(valid_readings(spark, data_dir))


def filter_month(spark: SparkSession, data_dir: str, month: str = "2024-06") -> DataFrame:
    """Valid readings of one calendar month (default June 2024)."""
    return readings.filter_month(valid_readings(spark, data_dir), month)


def filter_date(spark: SparkSession, data_dir: str, day: str = "2024-06-15") -> DataFrame:
    """Valid readings of one calendar date (default 2024-06-15)."""
    return readings.filter_date(valid_readings(spark, data_dir), day)


def daily_means(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Mean reading per meter and observed date, optionally for one month."""
    valid = valid_readings(spark, data_dir)
    if month is not None:
        valid = readings.filter_month(valid, month)
    return consumption.daily_means(valid)


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed days and mean of daily means per meter and month."""
    return consumption.month_summary(valid_readings(spark, data_dir))


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per meter, date and observed hour."""
    return consumption.hourly_means(valid_readings(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full 24-hour profile per meter and observed date, empty hours at 0."""
    return consumption.hourly_profile(valid_readings(spark, data_dir))


def day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and date, the sum of hourly means and the peak hour."""
    return consumption.day_summary(valid_readings(spark, data_dir))


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and date ranges per meter, by month and overall."""
    months = materialised(spark, consumption.period_months(valid_readings(spark, data_dir)))
    return consumption.period_stats_from_months(months)


def water_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes CO2e per meter for all water used."""
    return consumption.water_co2(valid_readings(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each monthly total against the previous calendar month."""
    return consumption.month_over_month(monthly(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three hours of day by mean reading, per meter and month."""
    return consumption.peak_hours(valid_readings(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean and deviation of monthly totals per meter."""
    return consumption.monthly_profile(monthly(spark, data_dir))


def meter_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per meter and month."""
    hours = materialised(spark, consumption.hour_sums(valid_readings(spark, data_dir)))
    return consumption.meter_month_report_from_hours(hours)


def meter_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per meter, weekday and hour of day."""
    return consumption.meter_week_profile(valid_readings(spark, data_dir))


def meter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with no reading between each meter's first and last month."""
    return consumption.meter_gap_report(monthly(spark, data_dir))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of readings per meter."""
    return consumption.approx_usage_quantiles(valid_readings(spark, data_dir))


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months above 1.5 times the previous observed month."""
    return alerts.spike_alerts(monthly(spark, data_dir))


def high_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pattern alert per meter with two or more unusually high months."""
    return alerts.high_usage_alerts(monthly(spark, data_dir))


def leakage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leak alerts per meter, numbered."""
    return alerts.leakage_alerts(monthly_once(spark, data_dir))


def alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and status label per meter."""
    return alerts.alert_status(monthly_once(spark, data_dir))


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six latest observed monthly totals per meter."""
    return forecast.recent_months(monthly(spark, data_dir))


def history_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months per meter and which forecasts it qualifies for."""
    return forecast.history_eligibility(monthly(spark, data_dir))


def statistical_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-trend next-month forecast per meter."""
    return forecast.statistical_forecast(monthly(spark, data_dir))


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the month after each meter's latest reading."""
    return forecast.next_month_forecast(monthly(spark, data_dir))


def month_after_next_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two months after each meter's latest reading."""
    return forecast.month_after_next_forecast(monthly(spark, data_dir))


def actual_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history with forecast months appended."""
    return forecast.actual_and_forecast(monthly_once(spark, data_dir))


def day_of_month_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-of-month factors per meter."""
    return forecast.day_of_month_factors(valid_readings(spark, data_dir))


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast months spread over their days."""
    return daily_with_meta(spark, data_dir).select("meter_id", "horizon", "target_month", "date", "value")


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecasts spread over their hours."""
    return forecast.hourly_forecast(daily_forecast(spark, data_dir))


def daily_with_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    m, factors = forecast_inputs(spark, data_dir)
    return forecast.spread_daily(forecast.forecasts(m), factors)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month total, daily average, day and hour counts per meter and horizon."""
    return forecast.forecast_summary(daily_with_meta(spark, data_dir))


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic band around each monthly forecast."""
    return forecast.forecast_band(forecast.forecasts(monthly_once(spark, data_dir)))


def trend_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend per meter with month and forecast residuals."""
    m = monthly_once(spark, data_dir)
    return forecast.trend_residuals(m, forecast.forecasts(m))


def meter_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a meter used far more water than on its usual day."""
    return alerts.anomaly_days(days_once(spark, data_dir))


def meter_usage_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a meter's daily use moved to a new level and stayed there for four weeks or more."""
    return shifts.usage_shifts(readings.day_totals(valid_readings(spark, data_dir)))
