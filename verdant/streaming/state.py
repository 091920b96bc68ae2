"""Small keyed state kept as one table version per micro-batch.

``foreachBatch`` may run a batch again after a failure. Each batch therefore
writes its version to ``data/batch_id=<id>`` (overwriting on a rerun) and then
marks it committed under ``commits/batch_id=<id>``. A batch reads the latest
version committed *before* it, so a rerun of batch ``n`` rebuilds exactly the
same version ``n``: nothing is lost or counted twice.

Versions hold one row per key (device, member), so their size follows the
number of keys, not the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchVersions:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _latest_committed(self, before: int | None = None) -> int | None:
        """The highest committed batch id (below ``before`` when given), or None."""
        try:
            commits = self.spark.read.parquet(f"{self.path}/commits")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        return commits.agg(F.max("batch_id")).first()[0]

    def latest_before(self, batch_id: int) -> DataFrame | None:
        latest = self._latest_committed(batch_id)
        return None if latest is None else self.spark.read.parquet(f"{self.path}/data/batch_id={latest}")

    def latest(self) -> DataFrame | None:
        latest = self._latest_committed()
        return None if latest is None else self.spark.read.parquet(f"{self.path}/data/batch_id={latest}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/data/batch_id={batch_id}")
        marker = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"))
        marker.write.mode("overwrite").parquet(f"{self.path}/commits/batch_id={batch_id}")


def compare_versions(before: DataFrame | None, after: DataFrame, key: list[str]) -> DataFrame:
    """``key`` columns with the other columns as structs ``before`` and ``after``, null where a version lacks the row.

    Keys may hold nulls; each names one row at most in either version.
    """
    values = F.struct(*[c for c in after.columns if c not in key])
    before = after.limit(0) if before is None else before
    sides = after.select(*key, values.alias("after")).unionByName(
        before.select(*key, values.alias("before")), allowMissingColumns=True
    )
    return sides.groupBy(*key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("before", "after")])
