"""Worked examples with hand-computed answers, one per threshold and decision of the meter jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from verdant.operators import alerts, footprint, forecast, readings

RAW_SCHEMA = "meter_id bigint, reading_time string, kiloliters string, upload_id bigint, loaded_at timestamp"
LOADED = dt.datetime(2024, 5, 1)

# A made-up untidy meter file for the test: two readings in one hour, a tied peak, a bad number,
# a blank time and a missing month (March).
UNTIDY = [
    (" 2024-01-01 00:10:00 ", "2.0"),
    ("2024-01-01 00:40:00", "4.0"),
    ("2024-01-01 07:00:00", "6.0"),
    ("2024-01-01 19:00:00", "6.0"),
    ("2024-01-02 07:00:00", "10.0"),
    ("2024-01-02 08:00:00", "abc"),
    ("", "5.0"),
    ("02/01/2024 07:00", "49.0"),
    ("2024-04-01T23:00:00", "98.0"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(1, t, v, 7, LOADED) for t, v in UNTIDY], RAW_SCHEMA)


@pytest.fixture(scope="module")
def valid(raw):
    return readings.clean_readings(raw)


def test_cleaning(raw, valid):
    report = readings.cleaning_report(raw).collect()[0]
    assert (report.rows_in, report.rows_kept, report.warning, report.meter_id) == (9, 7, False, 1)
    s = readings.dataset_summary(valid).collect()[0]
    assert (s.rows, s.first_date, s.last_date, s.total, s.mean) == (
        7, dt.date(2024, 1, 1), dt.date(2024, 4, 1), 175.0, 25.0)


def test_value_and_time_rules(spark):
    cases = [
        ("2024-02-30 00:00:00", "1", False), ("2024-02-29", "1", True), ("12/31/2024 23:59:59", "1", True),
        ("2024-01-01 24:00:00", "1", False), ("2024-01-01T10:00", "1", False), ("13/01/2024", "1", False),
        ("2024-01-01", "1e3", True), ("2024-01-01", ".5", True), ("2024-01-01", "-2", True),
        ("2024-01-01", "1,200", False), ("2024-01-01", "NaN", False), ("2024-01-01", "1e999", False),
        ("2024-01-01", "12.5kl", False), ("2024-01-01", "  7.25  ", True), ("2024-01-01", None, False),
    ]
    raw = spark.createDataFrame([(i, t, v, i, LOADED) for i, (t, v, _) in enumerate(cases)], RAW_SCHEMA)
    kept = {r.meter_id for r in readings.clean_readings(raw).collect()}
    assert kept == {i for i, (_, _, ok) in enumerate(cases) if ok}


def test_forecasts_band_and_trend(valid):
    monthly = readings.monthly_totals(valid)
    nxt = forecast.next_month_forecast(monthly).collect()[0]
    assert nxt.target_month == dt.date(2024, 5, 1)
    assert nxt.value == pytest.approx(72.8) and nxt.change_pct == pytest.approx(-25.714, abs=1e-3)
    after = forecast.month_after_next_forecast(monthly).collect()[0]
    assert (after.target_month, after.confidence) == (dt.date(2024, 6, 1), pytest.approx(0.6))
    assert after.value == pytest.approx(80.36)
    band = forecast.forecast_band(forecast.forecasts(monthly)).where("horizon = 1").collect()[0]
    assert (band.lower, band.upper) == (pytest.approx(63.7), pytest.approx(81.9))
    trend = forecast.trend_residuals(monthly, forecast.forecasts(monthly)).where("horizon = 0").orderBy("idx")
    rows = trend.collect()
    assert rows[0].slope == pytest.approx(35.0)
    assert [round(r.residual, 3) for r in rows] == [4.667, -9.333, 4.667]


SERIES = {
    1: [100, 110, 120],
    2: [300, 300, 100],
    3: [10, 10, 100],
    4: [100, 150],
    5: [0, 5],
    6: [100],
    7: [10] * 9 + [100, 100],
}


@pytest.fixture(scope="module")
def series(spark):
    rows = []
    for meter, totals in SERIES.items():
        for i, total in enumerate(totals):
            rows.append((meter, dt.date(2023 + (i // 12), i % 12 + 1, 1), float(total), 1))
    return spark.createDataFrame(rows, "meter_id bigint, month_start date, total double, readings bigint")


def test_statistical_forecast_examples(series):
    f1 = {r.meter_id: r.value for r in forecast.statistical_forecast(series).collect()}
    assert f1 == {1: pytest.approx(114), 2: pytest.approx(130), 3: pytest.approx(70), 4: pytest.approx(125),
                  5: pytest.approx(3.5), 7: pytest.approx(86.5)}
    f3 = {r.meter_id: r.value for r in forecast.month_after_next_forecast(series).collect()}
    assert f3 == {1: pytest.approx(115.8), 2: pytest.approx(121), 3: pytest.approx(79), 7: pytest.approx(90.55)}


def test_alert_examples(series):
    spikes = [(r.meter_id, r.change_pct) for r in alerts.spike_alerts(series).collect()]
    assert {m for m, _ in spikes} == {3, 5, 7}
    assert [c for m, c in spikes if m == 3] == [pytest.approx(900.0)]
    assert [c for m, c in spikes if m == 5] == [None]
    pattern = alerts.high_usage_alerts(series).collect()
    assert [r.meter_id for r in pattern] == [7]
    assert pattern[0].threshold == pytest.approx(95.79, abs=0.01)
    assert len(pattern[0].months) == 2


def test_spreading_a_forecast(spark):
    fc = spark.createDataFrame(
        [(1, 1, dt.date(2024, 2, 1), 2900.0, 2900.0, 0.75, "Statistical method")],
        "meter_id bigint, horizon int, target_month date, value double, last double, confidence double, method string",
    )
    no_factors = spark.createDataFrame([], "meter_id bigint, factors array<double>")
    daily = forecast.spread_daily(fc, no_factors)
    values = {r.date: r.value for r in daily.collect()}
    assert len(values) == 29
    assert values[dt.date(2024, 2, 5)] == pytest.approx(95.0)
    assert values[dt.date(2024, 2, 3)] == pytest.approx(110.0)
    summary = forecast.forecast_summary(daily).collect()[0]
    assert (summary.total, round(summary.daily_avg, 1), summary.days, summary.hours) == (
        pytest.approx(2875.0), 99.1, 29, 696)
    hourly = forecast.hourly_forecast(daily)
    saturday = {r.ts.hour: r.value for r in hourly.where(F.to_date("ts") == dt.date(2024, 2, 3)).collect()}
    assert (round(saturday[7], 3), round(saturday[2], 3), round(saturday[12], 3)) == (6.417, 1.375, 4.583)
    assert hourly.agg(F.sum("value")).first()[0] == pytest.approx(2719.27, abs=0.01)
    assert min(r.ts for r in hourly.collect()) == dt.datetime(2024, 2, 1, 0, 0)


def test_day_of_month_factors_need_more_than_30_readings(spark):
    rows = [(1, f"2024-01-{d:02d} 10:00:00", str(d), 1, LOADED) for d in range(1, 31)]
    few = readings.clean_readings(spark.createDataFrame(rows, RAW_SCHEMA))
    assert {r.factor for r in forecast.day_of_month_factors(few).collect()} == {1.0}
    more = readings.clean_readings(spark.createDataFrame(rows + [(1, "2024-02-01 10:00:00", "1", 1, LOADED)],
                                                         RAW_SCHEMA))
    factors = {r.day: r.factor for r in forecast.day_of_month_factors(more).collect()}
    assert len(factors) == 31 and factors[31] == 1.0 and factors[2] == pytest.approx(2 / (sum(range(1, 31)) / 30))


def test_seeded_noise_is_deterministic_and_standard(spark):
    from verdant.functions import standard_normal

    keys = spark.range(20000).withColumn("z", standard_normal(7, F.col("id")))
    stats = keys.agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).first()
    assert abs(stats.m) < 0.05 and abs(stats.s - 1) < 0.05
    again = spark.range(20000).repartition(5).withColumn("z", standard_normal(7, F.col("id")))
    assert {r.id: r.z for r in keys.collect()} == {r.id: r.z for r in again.collect()}


def test_noise_is_off_unless_seeded(series):
    plain = {r.meter_id: r.value for r in forecast.forecasts(series).where("horizon = 1").collect()}
    assert plain == {r.meter_id: r.value for r in forecast.statistical_forecast(series).collect()}
    noisy = {r.meter_id: (r.value, r.last) for r in forecast.forecasts(series, noise_seed=3).where("horizon = 1").collect()}
    assert noisy.keys() == plain.keys()
    for meter, (value, last) in noisy.items():
        low, high = sorted((0.7 * last, 1.3 * last))
        assert low - 1e-9 <= value <= high + 1e-9
    assert noisy == {r.meter_id: (r.value, r.last) for r in forecast.forecasts(series, noise_seed=3).where("horizon = 1").collect()}


def test_backtest_of_a_rising_meter(spark):
    totals = [(1, dt.date(2024, m, 1), float(v)) for m, v in ((1, 100), (2, 110), (3, 120), (4, 130))]
    totals += [(2, dt.date(2024, m, 1), 50.0) for m in (1, 2, 3, 5)] + [(3, dt.date(2024, 1, 1), 5.0)]
    monthly = spark.createDataFrame(totals, "meter_id bigint, month_start date, total double")
    got = {(r.meter_id, r.horizon): r for r in forecast.backtest_summary(forecast.backtest_forecasts(monthly)).collect()}
    assert sorted(got) == [(1, 1), (2, 1), (2, 2)]  # meter 2 skips April: May is two months after March
    rising = got[1, 1]
    assert (rising.tests, rising.naive_mae, rising.in_band) == (2, 10.0, 0.0)
    assert rising.mae == pytest.approx(15.5) and rising.bias == pytest.approx(-15.5)
    assert rising.mape == pytest.approx((15 / 120 + 16 / 130) * 50)
    assert got[2, 2].tests == 1 and got[2, 2].mae == pytest.approx(0) and got[2, 2].in_band == 1


def test_anomaly_days_need_twenty_dates(spark):
    def days(meter, *totals):
        return [(meter, dt.date(2024, 1, 1) + dt.timedelta(i), t, 1) for i, t in enumerate(totals)]

    made = days(1, *[10.0] * 19, 30.0) + days(2, *[10.0] * 18, 30.0) + days(3, *[10.0] * 19, 10.0 + 1e-10)
    found = alerts.anomaly_days(spark.createDataFrame(made, "meter_id bigint, date date, day_sum double, day_readings bigint"))
    assert [tuple(r) for r in found.collect()] == [(1, dt.date(2024, 1, 20), 30.0, 10.0, 10.0)]


def test_green_report_of_organizations(spark):
    organizations = spark.createDataFrame([(1,), (2,)], "org_id bigint")
    members = spark.createDataFrame([(10, 1), (11, 1), (20, 2), (30, 9)], "member_id bigint, org_id bigint")
    schema = "member_id bigint, period string, " + ", ".join(
        f"{s}_kg double" for s in ("electricity", "water", "waste", "transport", "gas", "total"))
    reported = [(10, "2024-01", 5.0, 0.0, 5.0, 0.0, 0.0, 10.0), (11, "2024-01", 0.0, 0.0, 0.0, 10.0, 0.0, 10.0),
                (10, "2024-02", 0.0, 0.0, 30.0, 0.0, 0.0, 30.0), (10, "2024-13", 1.0, 0.0, 0.0, 0.0, 0.0, 1.0),
                (10, "2024-04", 1.0, 1.0, 0.0, 0.0, 0.0, 2.0), (30, "2024-01", 1.0, 0.0, 0.0, 0.0, 0.0, 1.0)]
    events = [(m, dt.datetime(2024, month, 9)) for m, month in ((10, 3), (10, 3), (11, 3), (20, 1), (99, 1))]
    report = footprint.organization_green_report(
        organizations, members, spark.createDataFrame(reported, schema), spark.createDataFrame(events, "member_id bigint, ts timestamp"))
    got = [(r.org_id, r.month.month, r.reporting_members, r.total_kg, r.top_source, r.change_pct, r.active_members, r.challenges)
           for r in report.orderBy("org_id", "month").collect()]
    assert got == [
        (1, 1, 2, 20.0, "transport", None, 0, 0),
        (1, 2, 1, 30.0, "waste", 50.0, 0, 0),
        (1, 3, 0, 0.0, None, None, 2, 3),
        (1, 4, 1, 2.0, "electricity", None, 0, 0),
        (2, 1, 0, 0.0, None, None, 1, 1),
    ]
