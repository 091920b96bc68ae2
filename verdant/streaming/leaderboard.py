"""Streaming challenge scores: points per member kept current and the ranking rebuilt per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import community
from verdant.streaming.state import BatchVersions

CHALLENGE_EVENT_SCHEMA = "event_id bigint, member_id bigint, ts timestamp, received_at timestamp"


def challenge_event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Challenge events landing as Parquet files in ``path``, a folder or pattern.

    A micro-batch takes all waiting files; ``files_per_batch`` limits it where one batch
    would be too large for the cluster. No file is left out.
    """
    stream = spark.readStream.schema(CHALLENGE_EVENT_SCHEMA)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def run_leaderboard(events: DataFrame, members: DataFrame, target: str, checkpoint: str) -> None:
    """Fold each batch into per-member points (``<target>/points``) and re-rank all members (``<target>/ranking``).

    Events of unknown members go to ``<target>/rejects/batch_id=<id>``. Points per
    member are summed with the previous version, so order, lateness and batch sizes
    do not change the result, and a replayed batch rebuilds the same version.
    """
    spark = events.sparkSession
    points = BatchVersions(spark, f"{target}/points")
    ranking = BatchVersions(spark, f"{target}/ranking")
    roster = members.select("member_id", "name", "org_id", "green_score")

    def update(batch: DataFrame, batch_id: int) -> None:
        community.unknown_member_events(batch, roster).write.mode("overwrite").parquet(
            f"{target}/rejects/batch_id={batch_id}"
        )
        counted = batch.groupBy("member_id").agg(F.count(F.lit(1)).alias("points"))  # before the join: one row for a busy member
        counted = counted.join(roster.select("member_id"), "member_id", "left_semi")
        previous = points.latest_before(batch_id)
        merged = counted if previous is None else counted.unionByName(previous)
        points.write(merged.groupBy("member_id").agg(F.sum("points").alias("points")), batch_id)

        current = points.latest_before(batch_id + 1)
        scores = roster.join(current, "member_id", "left").select(
            "member_id",
            (F.col("green_score") + F.coalesce(F.col("points"), F.lit(0))).alias("score"),
        )
        ranking.write(community.leaderboard(scores, roster), batch_id)

    query = (
        events.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ranking(spark: SparkSession, target: str, members: DataFrame) -> DataFrame:
    """The latest ranking; before any batch, members ranked by their stored scores."""
    latest = BatchVersions(spark, f"{target}/ranking").latest()
    if latest is None:
        scores = members.select("member_id", F.col("green_score").alias("score"))
        return community.leaderboard(scores, members)
    return latest.select("rank", "member_id", "name", "org_id", "score")
