"""Streaming jobs run over a data folder: the stored table file is the landing input.

Each job runs its stream until the available input is processed
(``availableNow``) and returns the resulting table. Checkpoints and outputs live
in the job store, so running again resumes from the checkpoint and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.session import store_dir
from verdant.sources.tables import read_table, stream_path
from verdant.streaming import alerts as leak_alerts
from verdant.streaming import leaderboard as lb
from verdant.streaming import outages
from verdant.streaming import sensors as ss


def stream_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings table after streaming every post through ingestion."""
    target = store_dir(spark, data_dir, "stream_sensor_ingest")
    posts = ss.sensor_post_stream(spark, stream_path(data_dir, "sensor_posts"))
    ss.run_sensor_ingest(posts, target, f"{target}/_checkpoint")
    return ss.read_ingested(spark, target)


def stream_sensor_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest readings per device after streaming every post."""
    target = store_dir(spark, data_dir, "stream_sensor_dashboard")
    posts = ss.sensor_post_stream(spark, stream_path(data_dir, "sensor_posts"))
    ss.run_sensor_dashboard(posts, target, f"{target}/_checkpoint")
    return ss.read_dashboard(spark, target)


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ranking after streaming every challenge event."""
    target = store_dir(spark, data_dir, "stream_leaderboard")
    members = read_table(spark, data_dir, "members")
    events = lb.challenge_event_stream(spark, stream_path(data_dir, "challenge_events"))
    lb.run_leaderboard(events, members, target, f"{target}/_checkpoint")
    return lb.read_ranking(spark, target, members)


def stream_leak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak alerts open after streaming every meter row."""
    target = store_dir(spark, data_dir, "stream_leak_alerts")
    raw = leak_alerts.meter_reading_stream(spark, stream_path(data_dir, "meter_readings"))
    leak_alerts.run_leak_alerts(raw, target, f"{target}/_checkpoint")
    return leak_alerts.read_leak_alerts(spark, target)


def stream_sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices' silences after streaming every post."""
    target = store_dir(spark, data_dir, "stream_sensor_outages")
    posts = ss.sensor_post_stream(spark, stream_path(data_dir, "sensor_posts"))
    outages.run_sensor_outages(posts, target, f"{target}/_checkpoint")
    return outages.read_sensor_outages(spark, target)
