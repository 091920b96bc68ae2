"""Readings from bulk batches and uploaded files merged into one history, where later files correct earlier data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_covers(filed: DataFrame) -> DataFrame:
    """Per meter and day, the parts of the day that files cover, each with the latest file that covers it.

    A file covers its meter from its earliest to its latest reading, both included. Files that
    cover the same part of a day, such as all of it, become one entry.
    """
    files = filed.groupBy("meter_id", "file_id", "uploaded_at").agg(F.min("ts").alias("since"), F.max("ts").alias("until"))
    days = files.select(
        "*", F.explode(F.sequence(F.to_date("since"), F.to_date("until"))).alias("day"), F.struct("uploaded_at", "file_id").alias("file")
    )
    inside = [
        F.when(F.to_date("since") == F.col("day"), F.col("since")).alias("since"),
        F.when(F.to_date("until") == F.col("day"), F.col("until")).alias("until"),
    ]
    parts = days.select("meter_id", "day", "file", *inside).groupBy("meter_id", "day", "since", "until").agg(F.max("file").alias("file"))
    return parts.groupBy("meter_id", "day").agg(F.collect_list(F.struct("since", "until", "file")).alias("covers"))


def corrected_history(bulk: DataFrame, filed: DataFrame) -> DataFrame:
    """Every reading that no file replaces: meter_id, ts, consumption, ``source`` (file or bulk) and source_id.

    ``bulk`` has meter_id, ts, consumption and upload_id; ``filed`` has file_id, uploaded_at, meter_id,
    ts and consumption. A file replaces all bulk readings of its meter in the time it covers, and
    the lines of files uploaded earlier (at the same time: with a lower id). Lines without a meter
    are left out; repeated readings stay. Readings meet the covers of their meter and day, so the
    rows of a busy meter are spread over its days.
    """
    filed = filed.where(F.col("meter_id").isNotNull())
    columns = ["meter_id", "ts", "consumption"]
    own = F.struct("uploaded_at", "file_id")
    rows = filed.select(*columns, F.lit("file").alias("source"), F.col("file_id").alias("source_id"), own.alias("own")).unionByName(
        bulk.select(*columns, F.lit("bulk").alias("source"), F.col("upload_id").alias("source_id")), allowMissingColumns=True
    )
    joined = rows.withColumn("day", F.to_date("ts")).join(day_covers(filed), ["meter_id", "day"], "left")
    replaced = F.exists(
        "covers",
        lambda c: (c["since"].isNull() | (c["since"] <= F.col("ts")))
        & (c["until"].isNull() | (c["until"] >= F.col("ts")))
        & (F.col("own").isNull() | (c["file"] > F.col("own"))),
    )
    return joined.where(F.col("covers").isNull() | ~replaced).select(*columns, "source", "source_id")
