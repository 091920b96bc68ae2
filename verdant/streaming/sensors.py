"""Streaming sensor jobs: ingestion into the readings table and the live dashboard.

Sources are Parquet files of posts landing in a folder, read with Structured
Streaming's file source. No watermark is set: late readings are never dropped,
and the dashboard ranks by event time, so a late reading never displaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import sensors
from verdant.sources import sensor_posts
from verdant.streaming.state import BatchVersions

SENSOR_POST_SCHEMA = "post_id bigint, device_id bigint, received_at timestamp, body string"


def sensor_post_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Posts landing as Parquet files in ``path``, a folder or pattern.

    A micro-batch takes all waiting files; ``files_per_batch`` limits it where one batch
    would be too large for the cluster. No file is left out.
    """
    stream = spark.readStream.schema(SENSOR_POST_SCHEMA)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def run_sensor_ingest(posts: DataFrame, target: str, checkpoint: str) -> None:
    """Append accepted readings to ``<target>/readings`` and rejects to ``<target>/rejected``.

    Each micro-batch writes its own ``batch_id`` partition, overwritten if the
    batch runs again, so after a restart every post appears exactly once.
    Runs until the currently available input is processed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = sensor_posts.parse_sensor_posts(batch).persist()
        sensor_posts.accepted_readings(parsed).write.mode("overwrite").parquet(
            f"{target}/readings/batch_id={batch_id}"
        )
        sensor_posts.rejected_posts(parsed).write.mode("overwrite").parquet(
            f"{target}/rejected/batch_id={batch_id}"
        )
        parsed.unpersist()

    query = (
        posts.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/readings").select(*sensor_posts.READING_COLUMNS)


def run_sensor_dashboard(posts: DataFrame, target: str, checkpoint: str) -> None:
    """Keep each device's ten newest readings (``<target>/top``) and snapshot (``<target>/snapshot``).

    Every batch ranks its own readings per device (keeping at most ten per task),
    merges them with the previous version and ranks again.
    """
    spark = posts.sparkSession
    top_versions = BatchVersions(spark, f"{target}/top")
    snapshot_versions = BatchVersions(spark, f"{target}/snapshot")

    def update(batch: DataFrame, batch_id: int) -> None:
        readings = sensor_posts.accepted_posts(batch)
        fresh = sensors.recent_sensor_readings(readings).drop("rank")
        previous = top_versions.latest_before(batch_id)
        merged = fresh if previous is None else fresh.unionByName(previous.drop("rank"))
        top = sensors.top_per_device(merged).select(*sensors.DASHBOARD_COLUMNS)
        top_versions.write(top, batch_id)
        latest = top_versions.latest_before(batch_id + 1)
        snapshot_versions.write(latest.where(F.col("rank") == 1).drop("rank"), batch_id)

    query = (
        posts.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_dashboard(spark: SparkSession, target: str) -> DataFrame:
    latest = BatchVersions(spark, f"{target}/top").latest()
    if latest is None:
        return spark.createDataFrame(
            [],
            "device_id bigint, rank int, reading_id bigint, ts timestamp, temperature double, humidity double, "
            "air_quality double, weight double, carbon_index double",
        )
    return latest.select(*sensors.DASHBOARD_COLUMNS)
