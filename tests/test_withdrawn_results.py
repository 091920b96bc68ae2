"""Streams whose earlier results late rows can undo: any batches and restarts end in the batch result.

The meters and devices of the short histories are made up for the test.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same
from verdant.plans import meter_sql, sensors
from verdant.streaming import alerts, outages
from verdant.streaming.sensors import sensor_post_stream


def arrive(spark, table, folder, name):
    table.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def run_alerts(spark, folder, out, files=None):
    alerts.run_leak_alerts(alerts.meter_reading_stream(spark, f"{folder}/*", files), out, f"{out}/_ckpt")


def run_outages(spark, folder, out, files=None):
    outages.run_sensor_outages(sensor_post_stream(spark, f"{folder}/*", files), out, f"{out}/_ckpt")


def in_parts(spark, source, folder, order, parts):
    rows = source.orderBy(order).collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        yield arrive(spark, spark.createDataFrame(rows[i * size : (i + 1) * size], source.schema), folder, str(i))


@pytest.mark.parametrize("run, read, table, order, sql", [
    (run_alerts, alerts.read_leak_alerts, "meter_readings", "loaded_at", meter_sql.LEAKAGE_ALERTS_SQL),
    (run_outages, outages.read_sensor_outages, "sensor_posts", "post_id", sensors.SENSOR_OUTAGES_SQL),
])
def test_any_batches_end_in_the_batch_result(spark, small_dir, tmp_path, run, read, table, order, sql):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part, _ in enumerate(in_parts(spark, spark.read.parquet(f"{small_dir}/{table}.parquet"), folder, order, 4)):
        if part != 1:
            run(spark, folder, out, 1)
    run(spark, folder, out)
    assert_same(read(spark, out), sql, small_dir)


def test_late_reading_withdraws_an_alert(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    loads = [[("2024-01-05", "10"), ("2024-02-05", "16"), ("2024-03-01", "16")], [("2024-01-06", "5"), ("2024-04-01", "40")], [("x", "9")]]
    for i, rows in enumerate(loads):
        table = [(1, time, value, i, datetime(2024, 5, 1 + i)) for time, value in rows]
        arrive(spark, spark.createDataFrame(table, alerts.METER_READING_SCHEMA), folder, str(i))
        run_alerts(spark, folder, out)
    logged = spark.read.parquet(f"{out}/log").orderBy("batch_id", "month").collect()
    assert [(r.batch_id, r.action, str(r.month)) for r in logged] == [
        (0, "raised", "2024-02-01"), (1, "withdrawn", "2024-02-01"), (1, "raised", "2024-04-01")
    ]
    assert [(r.seq, str(r.month), r.change_pct) for r in alerts.read_leak_alerts(spark, out).collect()] == [(1, "2024-04-01", 150.0)]


def test_late_posts_split_end_and_withdraw_silences(spark, tmp_path):
    folder, out, start = str(tmp_path / "in"), str(tmp_path / "out"), datetime(2024, 1, 1)
    batches = [
        [(1, 0, "{}"), (1, 30, "{}"), (2, 0, "{}"), (None, 31, "{}")],  # device, day of arrival, body
        [(1, 37, '{"timestamp": "2024-01-11T00:00:00Z"}'), (2, 38, "not json")],
        [(1, 38, '{"timestamp": "2024-01-17T12:00:00Z"}'), (1, 38, '{"timestamp": "2024-01-24T00:00:00Z"}'), (2, 40, "{}")],
    ]
    for i, rows in enumerate(batches):
        table = [(10 * i + j, device, start + timedelta(days=day), body) for j, (device, day, body) in enumerate(rows)]
        arrive(spark, spark.createDataFrame(table, "post_id bigint, device_id bigint, received_at timestamp, body string"), folder, str(i))
        run_outages(spark, folder, out)
    found = sorted((r.device_id, (r.silent_from - start).days, r.silent_until and (r.silent_until - start).days, r.days)
                   for r in outages.read_sensor_outages(spark, out).collect())
    assert found == [(1, 0, 10, 10.0), (1, 30, None, 10.0), (2, 0, 40, 40.0)]
    logged = spark.read.parquet(f"{out}/log").collect()
    assert sorted((r.batch_id, r.device_id, r.action, (r.silent_from - start).days) for r in logged) == [
        (0, 1, "reported", 0), (0, 2, "reported", 0), (1, 1, "ended", 0), (1, 1, "reported", 10), (1, 1, "reported", 30),
        (2, 1, "withdrawn", 10), (2, 2, "ended", 0),
    ]
