"""Odd sensor bodies, CSV lines and table layouts. All inputs are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from verdant.plans import community, exports, sensors, streams
from verdant.session import store_dir
from verdant.sources import sensor_posts


def test_one_odd_body_is_rejected_and_the_others_arrive(spark):
    bodies = {
        '{"temperature":1,"timestamp":1700000000000000000}': "bad_timestamp",
        '{"temperature":1,"timestamp":1e300}': "bad_timestamp",
        '{"temperature":1} junk': "bad_json", '{"temperature":1}}': "bad_json", '{"a":1},{"a":2}': "bad_json",
        "[]": "bad_json", "": "bad_json", '{"temperature":': "bad_json",
        '{"temperature":1,"timestamp":"2024-05-01T10:00:00+05"}': None, '{"temperature":1}': None, "{}": None,
    }
    posts = spark.createDataFrame([(i, 1, b) for i, b in enumerate(bodies)], "post_id long, device_id long, body string")
    parsed = sensor_posts.parse_sensor_posts(posts.withColumn("received_at", F.timestamp_seconds(F.lit(1_700_000_000))))
    rejected = {r.post_id: r.reason for r in sensor_posts.rejected_posts(parsed).collect()}
    assert rejected == {i: r for i, r in enumerate(bodies.values()) if r}
    assert sensor_posts.accepted_readings(parsed).count() == 3


def test_streams_read_a_table_in_several_files(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    for name in ("sensor_posts", "challenge_events", "members"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for data_dir in (folder, small_dir):
        streamed = streams.stream_sensor_ingest(spark, data_dir)
        assert streamed.exceptAll(sensors.ingest_sensor_json(spark, data_dir).select(streamed.columns)).isEmpty()
        assert streamed.count() == sensors.ingest_sensor_json(spark, data_dir).count() > 0
        ranked = streams.stream_leaderboard(spark, data_dir)
        assert ranked.exceptAll(community.leaderboard(spark, data_dir).select(ranked.columns)).isEmpty()


def test_signups_of_an_earlier_batch_stay(spark, tmp_path, small_dir):
    folder = str(tmp_path / "roster")
    spark.read.parquet(os.path.join(small_dir, "organizations.parquet")).write.parquet(f"{folder}/organizations.parquet")
    columns = "request_id long, org_name string, email string, pass_key string, requested_at timestamp"
    for number in (1, 2, 2):
        batch = spark.createDataFrame([(number, f"Org {number}", f"{number}@made.up", f"made-up-{number}", None)], columns)
        batch = batch.withColumn("requested_at", F.current_timestamp())
        batch.write.mode("overwrite").parquet(f"{folder}/org_signups.parquet")
        community.register_organizations(spark, folder).count()
    added = spark.read.parquet(store_dir(spark, folder, "register_organizations") + "/added_organizations").collect()
    assert sorted(r.request_id for r in added) == [1, 2] and len({r.org_id for r in added}) == 2


def test_forecast_files_of_earlier_months_stay_but_are_not_returned(spark, small_dir, tmp_path):
    folder = str(tmp_path / "meters")
    whole = spark.read.parquet(os.path.join(small_dir, "meter_readings.parquet"))
    early = whole.filter("reading_time < '2024-06'")
    early.write.parquet(f"{folder}/meter_readings.parquet")
    first = exports.write_forecast_csv(spark, folder).select("meter_id", "target_month").distinct().collect()
    whole.write.mode("overwrite").parquet(f"{folder}/meter_readings.parquet")
    again = exports.write_forecast_csv(spark, folder)
    assert first and again.groupBy("meter_id", "horizon").agg(F.countDistinct("target_month").alias("n")).filter("n > 1").isEmpty()
