"""Leak alerts kept current while meter batches arrive, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import alerts, readings
from verdant.streaming.state import BatchVersions, compare_versions

METER_READING_SCHEMA = "meter_id bigint, reading_time string, kiloliters string, upload_id bigint, loaded_at timestamp"
ALERT_SCHEMA = "meter_id bigint, seq int, alert_type string, month date, months array<date>, change_pct double"


def meter_reading_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw meter rows landing as Parquet files in ``path``, a folder or pattern.

    A micro-batch takes all waiting files; ``files_per_batch`` limits it where one batch
    would be too large for the cluster. No file is left out.
    """
    stream = spark.readStream.schema(METER_READING_SCHEMA)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def run_leak_alerts(raw: DataFrame, target: str, checkpoint: str) -> None:
    """Add each batch to the monthly totals and judge the alerts anew.

    ``<target>/totals`` and ``<target>/alerts`` hold a version for each batch. Readings count in
    their own month, however late: a late one may raise an alert there, or withdraw the one that
    a low total had caused in the month after. ``<target>/log/batch_id=<id>`` lists the alerts
    that a batch raised or withdrew. A high-usage alert stays the same one while its months change.
    """
    spark = raw.sparkSession
    totals, open_alerts = BatchVersions(spark, f"{target}/totals"), BatchVersions(spark, f"{target}/alerts")

    def update(batch: DataFrame, batch_id: int) -> None:
        added = readings.monthly_totals(readings.clean_readings(batch, with_upload=False))
        previous = totals.latest_before(batch_id)
        if previous is not None:
            added = added.unionByName(previous).groupBy("meter_id", "month_start").agg(
                F.sum("total").alias("total"), F.sum("readings").alias("readings")
            )
        totals.write(added, batch_id)
        open_alerts.write(alerts.leakage_alerts(totals.latest_before(batch_id + 1)), batch_id)
        compared = compare_versions(
            open_alerts.latest_before(batch_id), open_alerts.latest_before(batch_id + 1), ["meter_id", "alert_type", "month"]
        )
        action = F.when(F.col("before").isNull(), "raised").when(F.col("after").isNull(), "withdrawn")
        changed = compared.select(
            "meter_id", action.alias("action"), "alert_type", "month", F.coalesce("after", "before").alias("alert")
        ).where(F.col("action").isNotNull())
        changed.select("meter_id", "action", "alert_type", "month", "alert.months", "alert.change_pct").write.mode(
            "overwrite"
        ).parquet(f"{target}/log/batch_id={batch_id}")

    query = (
        raw.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_leak_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts open after the latest batch; none before the first."""
    latest = BatchVersions(spark, f"{target}/alerts").latest()
    columns = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]
    return spark.createDataFrame([], ALERT_SCHEMA) if latest is None else latest.select(*columns)
