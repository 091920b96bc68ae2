"""The list of silent devices, kept current while sensor posts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import outages
from verdant.sources import sensor_posts
from verdant.streaming.state import BatchVersions, compare_versions

OUTAGE_SCHEMA = "device_id bigint, silent_from timestamp, silent_until timestamp, days double"


def run_sensor_outages(posts: DataFrame, target: str, checkpoint: str) -> None:
    """Merge each batch into the devices' active spans and list the silences between them anew.

    ``<target>/spans`` and ``<target>/outages`` hold a version for each batch, ``<target>/clock`` the
    latest arrival of any post, which is what silences that last are measured against. No
    watermark is set: a reading counts at its own time, however late, and may end, shorten,
    split or remove a silence. ``<target>/log/batch_id=<id>`` lists the silences that a batch
    reported, ended (also at another time than before) or withdrew.
    """
    spark = posts.sparkSession
    spans, listed, clock = (BatchVersions(spark, f"{target}/{name}") for name in ("spans", "outages", "clock"))

    def update(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(F.unix_micros("received_at").alias("now"))
        known, seen = outages.active_spans(sensor_posts.accepted_posts(batch)), clock.latest_before(batch_id)
        if seen is not None:
            arrived, known = arrived.unionByName(seen), known.unionByName(spans.latest_before(batch_id))
        spans.write(outages.merge_spans(known), batch_id)
        clock.write(arrived.agg(F.max("now").alias("now")), batch_id)
        now = clock.latest_before(batch_id + 1).first()[0]
        listed.write(outages.silences(spans.latest_before(batch_id + 1), now), batch_id)
        compared = compare_versions(
            listed.latest_before(batch_id), listed.latest_before(batch_id + 1), ["device_id", "silent_from"]
        )
        action = (
            F.when(F.col("before").isNull(), "reported")
            .when(F.col("after").isNull(), "withdrawn")
            .when(~F.col("before.silent_until").eqNullSafe(F.col("after.silent_until")), "ended")
        )
        changed = compared.select("device_id", "silent_from", action.alias("action"), F.coalesce("after", "before").alias("silence"))
        changed.where(F.col("action").isNotNull()).select("device_id", "action", "silent_from", "silence.*").write.mode(
            "overwrite"
        ).parquet(f"{target}/log/batch_id={batch_id}")

    query = (
        posts.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_sensor_outages(spark: SparkSession, target: str) -> DataFrame:
    """The silences listed after the latest batch; none before the first."""
    latest = BatchVersions(spark, f"{target}/outages").latest()
    columns = [c.split()[0] for c in OUTAGE_SCHEMA.split(", ")]
    return spark.createDataFrame([], OUTAGE_SCHEMA) if latest is None else latest.select(*columns)
