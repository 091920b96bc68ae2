"""Laws every meter job keeps, whatever the data: on the small tables and on rows with nulls and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from verdant.operators import alerts, forecast, model, readings
from verdant.plans import meters


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def raw(spark, request):
    return meters.raw_readings(spark, request.getfixturevalue(request.param))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hours_sum_to_fixed_share_of_the_day(raw):
    valid = readings.clean_readings(raw)
    daily = forecast.daily_forecast(forecast.forecasts(readings.monthly_totals(valid)), valid)
    hourly = forecast.hourly_forecast(daily).groupBy("meter_id", "horizon", F.to_date("ts").alias("date")).agg(
        F.sum("value").alias("hours")
    )
    joined = daily.join(hourly, ["meter_id", "horizon", "date"])
    assert joined.count() == daily.count()
    for r in joined.collect():
        assert r.hours == pytest.approx(r.value * 22.7 / 24, rel=1e-9, abs=1e-12)


def test_z_scores_invert(raw):
    std = model.standardize_monthly(readings.monthly_totals(readings.clean_readings(raw)))
    for r in std.collect():
        assert r.z * r.scale + r.mean == pytest.approx(r.total, rel=1e-9, abs=1e-9)


def test_keyed_run_equals_one_run_per_series(raw):
    monthly = readings.monthly_totals(readings.clean_readings(raw))
    together = _rows(alerts.leakage_alerts(monthly))
    meters_seen = [r.meter_id for r in monthly.select("meter_id").distinct().collect()]
    alone = []
    for meter in meters_seen:
        alone.extend(_rows(alerts.leakage_alerts(monthly.where(F.col("meter_id") == meter))))
    assert together == sorted(alone)


def test_statistical_forecast_stays_in_its_clip(raw):
    fc = forecast.statistical_forecast(readings.monthly_totals(readings.clean_readings(raw)))
    for r in fc.collect():
        low, high = sorted((0.7 * r.last, 1.3 * r.last))
        assert low - 1e-9 <= r.value <= high + 1e-9
