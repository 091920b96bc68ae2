"""Publishing loads into a partitioned Parquet table so that each key's latest load is what readers see.

A load appends its rows under an id of its own and then commits: a small table, ``<path>/loads``,
names the load that is current for each key (a batch or a file). Readers keep the rows of current
loads only. A load sent again therefore replaces all earlier rows of its keys, wherever they lie,
without rewriting anybody else's; a stop before the commit changes nothing for readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTENT_COLUMNS = ["rows_in", "high_sum", "low_sum"]


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def content_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the number of rows and two checksums that do not depend on their order."""
    row_hash = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.sum(F.shiftright(row_hash, 32)).alias("high_sum"),
        F.sum(row_hash.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low_sum"),
    )


def current_loads(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The latest committed load of each key, or None before the first commit."""
    loads = _read_if_present(spark, f"{path}/loads")
    if loads is None:
        return None
    others = [c for c in loads.columns if c != key]
    return loads.groupBy(key).agg(F.max_by(F.struct(*others), "load_no").alias("_l")).select(key, "_l.*")


def changed_keys(content: DataFrame, path: str, key: str) -> DataFrame:
    """Keys of ``content`` that have no current load, or one with other content: only these need loading."""
    loaded = current_loads(content.sparkSession, path, key)
    if loaded is not None:
        loaded = loaded.select(*[F.col(c).alias(f"_{c}") for c in [key, *CONTENT_COLUMNS]])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [key, *CONTENT_COLUMNS]]
        content = content.join(loaded, same, "left_anti")
    return content.checkpoint()


def append_load(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> str:
    """Append the rows of one load to ``<path>/rows``; readers see them once the returned id is committed."""
    load_id = uuid.uuid4().hex
    rows.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy(*partition_cols).parquet(f"{path}/rows")
    return load_id


def commit_load(keys: DataFrame, load_id: str, path: str) -> None:
    """Make ``load_id`` the current load of all ``keys``, also of those it holds no rows for."""
    loads = _read_if_present(keys.sparkSession, f"{path}/loads")
    last = 0 if loads is None else loads.agg(F.max("load_no")).first()[0] or 0
    keys.withColumns({"load_id": F.lit(load_id), "load_no": F.lit(last + 1)}).write.mode("append").parquet(f"{path}/loads")


def current_rows(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """Rows of the current loads; ``schema`` names the columns to read, partition columns included."""
    loads = current_loads(spark, path, key)
    if loads is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, load_id string").parquet(f"{path}/rows")
    loads = loads.select(F.col(key).alias("_key"), F.col("load_id").alias("_load"))
    current = F.col(key).eqNullSafe(F.col("_key")) & (F.col("load_id") == F.col("_load"))
    return rows.join(loads, current, "left_semi").drop("load_id")


def replace_by_key(rows: DataFrame, keys: DataFrame, path: str, key: str, partition_cols: Sequence[str]) -> None:
    """Publish ``rows`` so that, for each of ``keys``, the table shows exactly these rows, or none.

    ``keys`` are the distinct keys of the input, also those left without rows. Keys whose rows
    are as published already are skipped, so a rerun writes nothing.
    """
    content = keys.select(key).join(content_by_key(rows, key), key, "left").fillna(0, ["rows_in"])
    changed = changed_keys(content, path, key)
    if not changed.isEmpty():
        commit_load(changed, append_load(rows.join(changed.select(key), key, "left_semi"), path, partition_cols), path)
