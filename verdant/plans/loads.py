"""Bulk loads into published tables that can be rerun or resumed safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions import calendar_parts, month_start, utc_date
from verdant.operators import readings
from verdant.plans.meters import raw_readings
from verdant.plans.publish import append_load, changed_keys, commit_load, content_by_key, current_rows
from verdant.session import shared_dir, store_dir

HISTORY_COLUMNS = ["upload_id", "meter_id", "ts", "consumption", "date", "hour", "month", "year", "day_of_week"]
HISTORY_SCHEMA = (
    "upload_id bigint, meter_id bigint, ts timestamp_ntz, consumption double, date date, hour int, day_of_week int, "
    "reading_time string, kiloliters string, loaded_at timestamp, reason string, status string, year int, month int"
)


def load_meter_history(raw: DataFrame, target: str) -> None:
    """Load the batches (``upload_id``) of ``raw`` into the history table below ``target``.

    Valid and invalid rows are written in one pass, partitioned by ``status``, ``year`` and
    ``month``: valid rows lie in the month of their reading, so late batches land where
    readers look for them; invalid ones lie in the month they were loaded and keep their
    text with a reason. A batch sent again replaces all its earlier rows; one that is
    unchanged is skipped. The commit records each batch with its counts.
    """
    spark = raw.sparkSession
    shared_dir(spark)
    raw = raw.select("upload_id", "meter_id", "reading_time", "kiloliters", "loaded_at")
    changed = changed_keys(content_by_key(raw, "upload_id"), target, "upload_id")
    if changed.isEmpty():
        return
    wanted = changed.select(F.col("upload_id").alias("_changed"))
    parsed = readings.parse_readings(raw.join(wanted, F.col("upload_id").eqNullSafe(F.col("_changed")), "left_semi"))
    no_time, no_value = F.col("ts").isNull(), F.col("consumption").isNull()
    reason = F.when(no_time & no_value, "bad_time_and_value").when(no_time, "bad_time").when(no_value, "bad_value")
    parts = calendar_parts(F.col("ts"))
    valid, loaded_on = F.col("reason").isNull(), utc_date(F.col("loaded_at"))
    rows = parsed.withColumn("reason", reason).withColumns(
        parts
        | {
            "status": F.when(valid, "valid").otherwise("invalid"),
            "year": F.when(valid, parts["year"]).otherwise(F.year(loaded_on)),
            "month": F.when(valid, parts["month"]).otherwise(F.month(loaded_on)),
            "reading_time": F.when(~valid, F.col("reading_time")),
            "kiloliters": F.when(~valid, F.col("kiloliters")),
        }
    )
    load_id = append_load(rows, target, ["status", "year", "month"])
    written = spark.read.schema(f"{HISTORY_SCHEMA}, load_id string").parquet(f"{target}/rows")
    counts = written.where(F.col("load_id") == load_id).groupBy(F.col("upload_id").alias("_batch")).agg(
        F.count_if(F.col("status") == "valid").alias("rows_kept"), F.max("loaded_at").alias("loaded_at")
    )
    batches = changed.join(counts, F.col("upload_id").eqNullSafe(F.col("_batch")), "left").drop("_batch")
    commit_load(batches, load_id, target)


def read_meter_history(spark: SparkSession, target: str) -> DataFrame:
    """The valid readings of all batches."""
    table = current_rows(spark, target, "upload_id", HISTORY_SCHEMA)
    return table.where(F.col("status") == "valid").select(*HISTORY_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The invalid rows of all batches as they came, with a reason."""
    table = current_rows(spark, target, "upload_id", HISTORY_SCHEMA)
    return table.where(F.col("status") == "invalid").select(
        "upload_id", "meter_id", "reading_time", "kiloliters", "loaded_at", "reason"
    )


def meter_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every meter batch into the clean readings table and return the table's content."""
    target = store_dir(spark, data_dir, "meter_history_load")
    load_meter_history(raw_readings(spark, data_dir), target)
    return read_meter_history(spark, target)


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with calendar parts written as a table partitioned by year and month, then read back.

    The write replaces the whole table; readers then prune partitions by year and
    month. The result read back equals the readings written.
    """
    target = store_dir(spark, data_dir, "table_roundtrip")
    valid = readings.calendar_features(readings.clean_readings(raw_readings(spark, data_dir), with_upload=False))
    valid.write.mode("overwrite").partitionBy("year", "month").parquet(f"{target}/readings")
    back = spark.read.schema(valid.schema).parquet(f"{target}/readings")
    return back.select(
        "meter_id", "ts", "consumption", "date", "hour",
        F.col("month").cast("int"), F.col("year").cast("int"), "day_of_week",
    )


MONTH_SCHEMA = "upload_id bigint, meter_id bigint, loaded_at timestamp, readings bigint, added double, month_start date"


def load_month_totals(raw: DataFrame, target: str) -> None:
    """Add the batches (``upload_id``) of ``raw`` to the monthly totals stored below ``target``.

    What each batch adds to each month is kept, so a batch sent again replaces its earlier
    amounts and an unchanged one is skipped. ``<target>/totals`` holds the current totals by
    month; only months that a batch adds to, or no longer adds to, are written anew, and before
    the commit, so that a load that was stopped is done again in full.
    """
    spark = raw.sparkSession
    shared_dir(spark)
    raw = raw.select("upload_id", "meter_id", "reading_time", "kiloliters", "loaded_at")
    batches = content_by_key(raw, "upload_id").join(raw.groupBy("upload_id").agg(F.max("loaded_at").alias("loaded_at")), "upload_id")
    changed = changed_keys(batches, target, "upload_id")
    if changed.isEmpty():
        return
    valid = readings.clean_readings(raw.join(changed.select("upload_id"), "upload_id", "left_semi"))
    months = valid.groupBy("upload_id", "meter_id", month_start(F.col("ts")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("consumption").alias("added")
    )
    fresh = months.join(changed.select("upload_id", "loaded_at"), "upload_id").checkpoint()
    load_id = append_load(fresh, target, ["month_start"])

    held = current_rows(spark, target, "upload_id", MONTH_SCHEMA)
    replaced = held.join(changed.select("upload_id"), "upload_id", "left_semi")
    touched = fresh.select("month_start").unionByName(replaced.select("month_start")).distinct()
    kept = held.join(changed.select("upload_id"), "upload_id", "left_anti").join(touched, "month_start", "left_semi")
    totals = fresh.unionByName(kept).groupBy("meter_id", "month_start").agg(
        F.sum("added").alias("total"), F.sum("readings").alias("readings")
    )
    # A row without readings for each month, so that a month left without any is replaced as well.
    empty = touched.select(F.lit(None).cast("bigint").alias("meter_id"), "month_start", F.lit(0.0).alias("total"), F.lit(0).cast("bigint").alias("readings"))
    totals.unionByName(empty).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month_start"
    ).parquet(f"{target}/totals")
    commit_load(changed, load_id, target)


def read_month_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current monthly totals, as ``monthly_totals`` has them."""
    table = spark.read.schema("meter_id bigint, total double, readings bigint, month_start date").parquet(f"{target}/totals")
    return table.where("readings > 0").select("meter_id", "month_start", "total", "readings")


def read_month_revisions(spark: SparkSession, target: str) -> DataFrame:
    """How each batch changed each month: what it added, and the month's total once it was loaded."""
    by_load = Window.partitionBy("meter_id", "month_start").orderBy("loaded_at", "upload_id")
    rows = current_rows(spark, target, "upload_id", MONTH_SCHEMA)
    return rows.select(
        "meter_id", "month_start", F.row_number().over(by_load).cast("int").alias("revision"), "upload_id", "loaded_at",
        "readings", "added", F.sum("added").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total"),
    )


def meter_month_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every meter batch into the monthly totals and list how each changed them."""
    target = store_dir(spark, data_dir, "meter_month_revisions")
    load_month_totals(raw_readings(spark, data_dir), target)
    return read_month_revisions(spark, target)
