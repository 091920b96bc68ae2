"""Every meter job equals its reference SQL, on a small scale and on rows with nulls and repeats."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from verdant.plans import loads, meter_sql, meters, models

CASES = [
    ("clean_readings", meters.clean_readings, meter_sql.CLEAN_READINGS_SQL),
    ("calendar_features", meters.calendar_features, meter_sql.CALENDAR_FEATURES_SQL),
    ("monthly_totals", meters.monthly_totals, meter_sql.MONTHLY_TOTALS_SQL),
    ("spike_alerts", meters.spike_alerts, meter_sql.SPIKE_ALERTS_SQL),
    ("high_usage_alerts", meters.high_usage_alerts, meter_sql.HIGH_USAGE_ALERTS_SQL),
    ("leakage_alerts", meters.leakage_alerts, meter_sql.LEAKAGE_ALERTS_SQL),
    ("alert_status", meters.alert_status, meter_sql.ALERT_STATUS_SQL),
    ("cleaning_report", meters.cleaning_report, meter_sql.CLEANING_REPORT_SQL),
    ("dataset_summary", meters.dataset_summary, meter_sql.DATASET_SUMMARY_SQL),
    ("ordered_readings", meters.ordered_readings, meter_sql.ORDERED_READINGS_SQL),
    ("filter_month", meters.filter_month, meter_sql.FILTER_MONTH_SQL),
    ("filter_date", meters.filter_date, meter_sql.FILTER_DATE_SQL),
    ("daily_means", meters.daily_means, meter_sql.DAILY_MEANS_SQL),
    ("month_summary", meters.month_summary, meter_sql.MONTH_SUMMARY_SQL),
    ("hourly_means", meters.hourly_means, meter_sql.HOURLY_MEANS_SQL),
    ("hourly_profile", meters.hourly_profile, meter_sql.HOURLY_PROFILE_SQL),
    ("day_summary", meters.day_summary, meter_sql.DAY_SUMMARY_SQL),
    ("period_stats", meters.period_stats, meter_sql.PERIOD_STATS_SQL),
    ("water_co2", meters.water_co2, meter_sql.WATER_CO2_SQL),
    ("month_over_month", meters.month_over_month, meter_sql.MONTH_OVER_MONTH_SQL),
    ("peak_hours", meters.peak_hours, meter_sql.PEAK_HOURS_SQL),
    ("monthly_profile", meters.monthly_profile, meter_sql.MONTHLY_PROFILE_SQL),
    ("meter_gap_report", meters.meter_gap_report, meter_sql.METER_GAP_REPORT_SQL),
    ("meter_week_profile", meters.meter_week_profile, meter_sql.METER_WEEK_PROFILE_SQL),
    ("meter_month_report", meters.meter_month_report, meter_sql.METER_MONTH_REPORT_SQL),
    ("recent_months", meters.recent_months, meter_sql.RECENT_MONTHS_SQL),
    ("history_eligibility", meters.history_eligibility, meter_sql.HISTORY_ELIGIBILITY_SQL),
    ("statistical_forecast", meters.statistical_forecast, meter_sql.STATISTICAL_FORECAST_SQL),
    ("next_month_forecast", meters.next_month_forecast, meter_sql.NEXT_MONTH_FORECAST_SQL),
    ("month_after_next_forecast", meters.month_after_next_forecast, meter_sql.MONTH_AFTER_NEXT_FORECAST_SQL),
    ("actual_and_forecast", meters.actual_and_forecast, meter_sql.ACTUAL_AND_FORECAST_SQL),
    ("day_of_month_factors", meters.day_of_month_factors, meter_sql.DAY_OF_MONTH_FACTORS_SQL),
    ("daily_forecast", meters.daily_forecast, meter_sql.DAILY_FORECAST_SQL),
    ("hourly_forecast", meters.hourly_forecast, meter_sql.HOURLY_FORECAST_SQL),
    ("forecast_summary", meters.forecast_summary, meter_sql.FORECAST_SUMMARY_SQL),
    ("forecast_band", meters.forecast_band, meter_sql.FORECAST_BAND_SQL),
    ("trend_residuals", meters.trend_residuals, meter_sql.TREND_RESIDUALS_SQL),
    ("standardize_monthly", models.standardize_monthly, meter_sql.STANDARDIZE_MONTHLY_SQL),
    ("meter_anomaly_days", meters.meter_anomaly_days, meter_sql.METER_ANOMALY_DAYS_SQL),
    ("training_sequences", models.training_sequences, meter_sql.TRAINING_SEQUENCES_SQL),
    ("latest_sequence", models.latest_sequence, meter_sql.LATEST_SEQUENCE_SQL),
    ("training_split", models.training_split, meter_sql.TRAINING_SPLIT_SQL),
    ("meter_history_load", loads.meter_history_load, meter_sql.METER_HISTORY_SQL),
    ("table_roundtrip", loads.table_roundtrip, meter_sql.CALENDAR_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, small_dir, name, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
