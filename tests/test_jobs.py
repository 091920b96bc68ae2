"""Publishing, model, approximate and streaming jobs: round trips, reruns and accuracy bounds."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from verdant.plans import community, exports, loads, meter_sql, meters, models, sensors
from verdant.plans.publish import current_loads
from verdant.streaming import leaderboard as lb
from verdant.streaming import sensors as ss


def test_meter_history_load_is_idempotent(spark, small_dir):
    first = sorted(tuple(r) for r in loads.meter_history_load(spark, small_dir).collect())
    second = sorted(tuple(r) for r in loads.meter_history_load(spark, small_dir).collect())
    assert first == second
    assert_same(loads.meter_history_load(spark, small_dir), meter_sql.METER_HISTORY_SQL, small_dir)


def test_meter_history_batches_replace_themselves(spark, small_dir):
    raw = meters.raw_readings(spark, small_dir)
    target = tempfile.mkdtemp(prefix="verdant-history-")
    batches = [r.upload_id for r in raw.select("upload_id").distinct().orderBy("upload_id").collect()]
    half = set(batches[: len(batches) // 2])
    loads.load_meter_history(raw.where(F.col("upload_id").isin(half)), target)
    loads.load_meter_history(raw, target)
    loads.load_meter_history(raw.where(F.col("upload_id").isin(half)), target)
    assert_same(loads.read_meter_history(spark, target), meter_sql.METER_HISTORY_SQL, small_dir)


def test_forecast_csv_round_trip(spark, small_dir):
    back = exports.write_forecast_csv(spark, small_dir)
    hourly = meters.hourly_forecast(spark, small_dir)
    want = {(r.meter_id, r.horizon, r.ts.strftime("%Y-%m-%d %H:%M:%S")): r.value for r in hourly.collect()}
    got = {(r.meter_id, r.horizon, r.Datetime): r.AWU_kiloliters for r in back.collect()}
    assert want.keys() == got.keys()
    assert all(math.isclose(want[k], got[k], rel_tol=1e-12, abs_tol=1e-12) for k in want)
    rows_before = len(got)
    assert exports.write_forecast_csv(spark, small_dir).count() == rows_before


def test_forecast_export_matches_summary_and_band(spark, small_dir):
    out = {(r.meter_id, r.horizon): r for r in exports.hourly_forecast_export(spark, small_dir).collect()}
    summary = {(r.meter_id, r.horizon): r for r in meters.forecast_summary(spark, small_dir).collect()}
    band = {(r.meter_id, r.horizon): r for r in meters.forecast_band(spark, small_dir).collect()}
    assert out.keys() == summary.keys() == band.keys()
    for k, r in out.items():
        assert r.total == pytest.approx(summary[k].total) and r.lower == pytest.approx(band[k].lower)


def test_training_reports_counts_and_beats_zero(spark, medium_dir):
    report = models.train_forecaster(spark, medium_dir).collect()[0]
    split = models.training_split(spark, medium_dir)
    months = meters.history_eligibility(spark, medium_dir).where("train_ok").select("meter_id")
    eligible = split.join(months, "meter_id")
    assert report.samples == eligible.count()
    assert report.validation_samples == eligible.where("split = 'validation'").count()
    labels = models.training_sequences(spark, medium_dir).join(eligible.where("split = 'validation'"),
                                                               ["meter_id", "month_start"])
    baseline = labels.agg(F.avg(F.col("label") * F.col("label"))).first()[0]
    assert report.validation_mse <= 1.1 * baseline


def test_retrain_and_model_forecast(spark, medium_dir):
    scaler = {r.meter_id: (r.mean, r.scale) for r in models.retrain_forecaster(spark, medium_dir).collect()}
    std = models.standardize_monthly(spark, medium_dir)
    eligible = meters.history_eligibility(spark, medium_dir).where("train_ok")
    want = {r.meter_id: (r.mean, r.scale) for r in std.join(eligible, "meter_id").select(
        "meter_id", "mean", "scale").distinct().collect()}
    assert scaler.keys() == want.keys()
    for k in want:
        assert scaler[k] == (pytest.approx(want[k][0]), pytest.approx(want[k][1]))
    forecast = models.model_forecast(spark, medium_dir).collect()
    assert forecast and all(r.method == "ML model" for r in forecast)
    for r in forecast:
        jump = abs(r.value - r.last) > 1.5 * r.last
        assert r.confidence == (0.70 if jump else 0.90)


def test_model_round_trip(spark, small_dir):
    rows = models.model_roundtrip(spark, small_dir).collect()
    assert rows and all(r.fitted == pytest.approx(r.loaded) for r in rows)


def test_approximate_quantiles_within_rank_error(spark, small_dir):
    got = {r.meter_id: (r.p50, r.p95) for r in meters.approx_usage_quantiles(spark, small_dir).collect()}
    values = {}
    for r in meters.clean_readings(spark, small_dir).collect():
        values.setdefault(r.meter_id, []).append(r.consumption)
    for meter, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.95), got[meter]):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_approximate_devices_within_five_percent(spark, medium_dir):
    got = {r.day: r.approx_devices for r in sensors.approx_active_devices(spark, medium_dir).collect()}
    readings = sensors.accepted(spark, medium_dir).where("device_id is not null")
    exact = {r.day: r.n for r in readings.groupBy(F.to_date(F.col("ts")).alias("day")).agg(
        F.countDistinct("device_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_member_score_merge_counts_each_event_once(spark, small_dir):
    first = {r.member_id: (r.green_score, r.updated_at) for r in community.member_score_merge(spark, small_dir).collect()}
    again = {r.member_id: (r.green_score, r.updated_at) for r in community.member_score_merge(spark, small_dir).collect()}
    assert first == again
    scores = {r.member_id: r.score for r in community.challenge_scores(spark, small_dir).collect()}
    assert {k: v[0] for k, v in first.items()} == scores


def _landing(spark, source_dir, table, key, parts):
    """Split a stored table into ``parts`` files in key order, as if it arrived over time."""
    folder = tempfile.mkdtemp(prefix=f"verdant-landing-{table}-")
    rows = pq.read_table(os.path.join(source_dir, f"{table}.parquet")).sort_by(key)
    size = math.ceil(rows.num_rows / parts)
    files = []
    for i in range(parts):
        path = os.path.join(tempfile.mkdtemp(prefix="verdant-part-"), f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * size, size), path)
        files.append(path)
    return folder, files


def _arrive(folder, path):
    shutil.copy(path, os.path.join(folder, os.path.basename(path)))


def test_sensor_streams_survive_restart(spark, small_dir):
    folder, files = _landing(spark, small_dir, "sensor_posts", "post_id", 4)
    out = tempfile.mkdtemp(prefix="verdant-stream-")
    for path in files[:2]:
        _arrive(folder, path)
    ss.run_sensor_ingest(ss.sensor_post_stream(spark, folder), f"{out}/ingest", f"{out}/ingest_ckpt")
    ss.run_sensor_dashboard(ss.sensor_post_stream(spark, folder), f"{out}/dash", f"{out}/dash_ckpt")
    for path in files[2:]:
        _arrive(folder, path)
    for _ in range(2):
        ss.run_sensor_ingest(ss.sensor_post_stream(spark, folder), f"{out}/ingest", f"{out}/ingest_ckpt")
        ss.run_sensor_dashboard(ss.sensor_post_stream(spark, folder), f"{out}/dash", f"{out}/dash_ckpt")
    assert_same(ss.read_ingested(spark, f"{out}/ingest"), sensors.INGEST_SENSOR_JSON_SQL, small_dir)
    assert_same(ss.read_dashboard(spark, f"{out}/dash"), sensors.RECENT_SENSOR_READINGS_SQL, small_dir)


def test_leaderboard_stream_survives_restart(spark, small_dir):
    folder, files = _landing(spark, small_dir, "challenge_events", "received_at", 3)
    out = tempfile.mkdtemp(prefix="verdant-stream-")
    members = spark.read.parquet(os.path.join(small_dir, "members.parquet"))
    _arrive(folder, files[0])
    lb.run_leaderboard(lb.challenge_event_stream(spark, folder), members, out, f"{out}/_ckpt")
    for path in files[1:]:
        _arrive(folder, path)
    lb.run_leaderboard(lb.challenge_event_stream(spark, folder), members, out, f"{out}/_ckpt")
    lb.run_leaderboard(lb.challenge_event_stream(spark, folder), members, out, f"{out}/_ckpt")
    assert_same(lb.read_ranking(spark, out, members), community.LEADERBOARD_SQL, small_dir)
    rejected = spark.read.parquet(f"{out}/rejects").count()
    con = duckdb.connect()
    unknown = con.execute(
        f"select count(*) from '{small_dir}/challenge_events.parquet' e "
        f"where member_id not in (select member_id from '{small_dir}/members.parquet')"
    ).fetchone()[0]
    assert rejected == unknown


def test_model_month_forecasts_blend(spark, medium_dir):
    got = {(r.meter_id, r.horizon): r for r in models.model_month_forecasts(spark, medium_dir).collect()}
    statistical = {(r.meter_id, r.horizon) for r in
                   meters.next_month_forecast(spark, medium_dir).select("meter_id", F.lit(1).alias("horizon")).collect()}
    statistical |= {(r.meter_id, 2) for r in meters.month_after_next_forecast(spark, medium_dir).collect()}
    assert set(got) == statistical
    scaler = {r.meter_id for r in models.load_forecaster(spark, medium_dir)[1].collect()}
    for (meter, horizon), r in got.items():
        if meter in scaler:
            assert r.method == "ML model"
            allowed = (0.90, 0.70) if horizon == 1 else (0.90 * 0.85, 0.70 * 0.85)
            assert any(abs(r.confidence - c) < 1e-9 for c in allowed)
        else:
            assert r.method == "Statistical method"


def test_model_hourly_export_spreads_each_forecast(spark, small_dir):
    rows = exports.model_hourly_export(spark, small_dir).collect()
    wanted = {(r.meter_id, r.horizon): r.value for r in models.model_month_forecasts(spark, small_dir).collect()}
    assert {(r.meter_id, r.horizon) for r in rows} == set(wanted)
    assert "ML model" in {r.method for r in rows}
    folder = exports.store_dir(spark, small_dir, "model_hourly_export")
    hourly = exports.read_hourly_csv(spark, f"{folder}/hourly").groupBy("meter_id", "horizon", "target_month").count().collect()
    hours = {(r.meter_id, r.horizon, r.target_month): r["count"] for r in hourly}
    factors = {r.meter_id: r.factors for r in meters.forecast_inputs(spark, small_dir)[1].collect()}
    for r in rows:
        assert math.isclose(r.value, wanted[r.meter_id, r.horizon], rel_tol=1e-9)
        assert r.hours == r.days * 24 == hours[r.meter_id, r.horizon, r.target_month]
        dates = [r.target_month.replace(day=d + 1) for d in range(r.days)]
        spread = [r.value / r.days * factors[r.meter_id][d.day - 1] * (1.1 if d.weekday() >= 5 else 0.95) for d in dates]
        assert math.isclose(r.total, sum(max(0.0, x) for x in spread), rel_tol=1e-9, abs_tol=1e-9)


def test_replace_by_key_replaces_only_reloaded_keys(spark):
    from verdant.plans.publish import append_load, current_rows, replace_by_key

    schema = "batch bigint, month string, value double"
    path = tempfile.mkdtemp(prefix="verdant-publish-") + "/table"

    def load(rows, *batches):
        replace_by_key(spark.createDataFrame(rows, schema), spark.createDataFrame([(b,) for b in batches], "batch bigint"),
                       path, "batch", ["month"])

    def held():
        return sorted((r.batch, r.month, r.value) for r in current_rows(spark, path, "batch", schema).collect())

    assert held() == []
    load([(1, "a", 1.0), (1, "b", 2.0), (2, "b", 3.0)], 1, 2)
    load([(3, "c", 4.0)], 3)
    for _ in range(2):
        load([(1, "a", 10.0), (1, "b", 20.0), (1, "c", 30.0)], 1)
        assert held() == [(1, "a", 10.0), (1, "b", 20.0), (1, "c", 30.0), (2, "b", 3.0), (3, "c", 4.0)]
    append_load(spark.createDataFrame([(2, "b", 99.0)], schema), path, ["month"])  # a stop before the commit
    assert len(held()) == 5
    load([(1, "d", 5.0)], 1, 3)  # batch 1 moves to another month, batch 3 has no rows left
    assert held() == [(1, "d", 5.0), (2, "b", 3.0)]


def test_meter_batch_sent_again_leaves_no_old_row(spark):
    target = tempfile.mkdtemp(prefix="verdant-history-")
    schema = "meter_id bigint, reading_time string, kiloliters string, upload_id bigint, loaded_at timestamp"

    def load(*rows):
        made = [(1, when, value, batch, datetime(2024, 5, 1)) for batch, when, value in rows]
        loads.load_meter_history(spark.createDataFrame(made, schema), target)
        valid = sorted((r.upload_id, r.year, r.month, r.consumption) for r in loads.read_meter_history(spark, target).collect())
        bad = sorted((r.upload_id, r.kiloliters, r.reason) for r in loads.read_quarantine(spark, target).collect())
        return valid, bad

    assert load((7, "2024-01-05", "1"), (7, "2024-01-05", "x"), (8, "2024-01-06", "2")) == (
        [(7, 2024, 1, 1.0), (8, 2024, 1, 2.0)], [(7, "x", "bad_value")])
    assert load((7, "2024-03-05", "1"), (7, "2024-03-05", "3")) == ([(7, 2024, 3, 1.0), (7, 2024, 3, 3.0), (8, 2024, 1, 2.0)], [])
    assert load((7, "2024-03-05", "-")) == ([(8, 2024, 1, 2.0)], [(7, "-", "bad_value")])
    log = {r.upload_id: (r.rows_in, r.rows_kept) for r in current_loads(spark, target, "upload_id").collect()}
    assert log == {7: (1, 0), 8: (1, 1)}
