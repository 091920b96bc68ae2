"""Stored monthly totals and day summaries. The meters and devices of single tests are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same, duckdb_rows
from verdant.operators import sensors as sensor_views
from verdant.plans import loads, meter_sql, sensors
from verdant.session import store_dir


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_month_revisions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(loads.meter_month_revisions(spark, data_dir), meter_sql.METER_MONTH_REVISIONS_SQL, data_dir)
    totals = loads.read_month_totals(spark, store_dir(spark, data_dir, "meter_month_revisions"))
    assert_same(totals, meter_sql.MONTHLY_TOTALS_SQL, data_dir)


def test_batch_sent_again_replaces_its_amounts(spark, tmp_path):
    target, files = str(tmp_path), f"{tmp_path}/totals"
    schema = "upload_id bigint, meter_id bigint, reading_time string, kiloliters string, loaded_at timestamp"

    def load(upload, *rows):
        loaded = dt.datetime(2024, 6, upload)
        loads.load_month_totals(spark.createDataFrame([(upload, 1, t, v, loaded) for t, v in rows], schema), target)
        revisions = loads.read_month_revisions(spark, target).orderBy("month_start", "revision").collect()
        totals = loads.read_month_totals(spark, target).orderBy("month_start").collect()
        return [(r.month_start.month, r.upload_id, r.added, r.total) for r in revisions], [(r.month_start.month, r.total) for r in totals]

    def written(month):
        return sorted(p.name for p in (tmp_path / "totals" / f"month_start=2024-0{month}-01").iterdir())

    load(1, ("2024-01-05", "60"), ("2024-01-06", "40"), ("2024-02-01", "7"), ("2024-03-01", "1"))
    march = written(3)
    assert load(2, ("2024-01-07", "5")) == ([(1, 1, 100, 100), (1, 2, 5, 105), (2, 1, 7, 7), (3, 1, 1, 1)], [(1, 105), (2, 7), (3, 1)])
    assert load(2, ("2024-01-07", "5"))[1] == [(1, 105), (2, 7), (3, 1)] and written(3) == march
    assert load(1, ("2024-01-05", "50"), ("2024-03-01", "x"), ("2024-04-01", "2")) == ([(1, 1, 50, 50), (1, 2, 5, 55), (4, 1, 2, 2)], [(1, 55), (4, 2)])


def test_rolling_devices_within_five_percent(spark, medium_dir):
    found = {r.day: (r.active_7d, r.active_30d) for r in sensors.rolling_active_devices(spark, medium_dir).collect()}
    base = sensors.INGEST_SENSOR_JSON_SQL.rstrip().rstrip(";")
    _, seen = duckdb_rows(f"SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE), device_id FROM ({base}) WHERE device_id IS NOT NULL", medium_dir)
    by_day = {}
    for day, device in seen:
        by_day.setdefault(day, set()).add(device)
    assert found.keys() == by_day.keys()

    def exact(last, days):
        return len(set().union(*[by_day.get(last - dt.timedelta(days=i), set()) for i in range(days)]))

    for day, (week, month) in found.items():
        assert abs(week / exact(day, 7) - 1) <= 0.05 and abs(month / exact(day, 30) - 1) <= 0.05
    stored = spark.read.parquet(store_dir(spark, medium_dir, "rolling_active_devices") + "/day_sketches")
    last = max(by_day)
    assert abs(sensor_views.devices_between(stored, last - dt.timedelta(days=99), last) / exact(last, 100) - 1) <= 0.05
    assert sensor_views.devices_between(stored, dt.date(1999, 1, 1), dt.date(1999, 2, 1)) == 0
