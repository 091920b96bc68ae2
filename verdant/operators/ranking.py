"""Positions over large ordered sets without funnelling a whole group into one task.

A window ``row_number`` over an entire table, or over one very large group (one
meter, one score shared by most members), sorts all of those rows in a single
task. Here the rows are range-partitioned on the full sort key, which spreads
even a single hot group over many balanced tasks, and sorted within each
partition. ``monotonically_increasing_id`` then gives each row its index inside
its partition (the partition number sits in the upper bits, the row index in
the lower 33). A small table with one row per partition and group holds each
group's row count and first index there; a running sum over it gives the rows of
the same group in earlier partitions. Position = that offset + index in partition
- first index + 1.

The range-partitioned rows are materialised with ``checkpoint()`` so the count
and the numbering read the very same layout, also after a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import shared_dir


def sequence_number(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "seq",
    size: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``partition_by`` in ``order``.

    ``order`` lists sort expressions (``F.col(c).asc()`` or ``.desc()``); rows equal
    in all of them take consecutive positions in any order. ``partition_by``
    columns may hold nulls, which form a group. ``size`` names a column for the number of
    rows in the group.
    """
    shared_dir(df.sparkSession)
    groups = [F.col(c).asc_nulls_first() for c in partition_by]
    layout = (
        df.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumns({"_part": F.spark_partition_id(), "_index": F.monotonically_increasing_id()})
        .checkpoint()
    )
    per_part = layout.groupBy("_part", *partition_by).agg(
        F.min("_index").alias("_first"),
        F.count(F.lit(1)).alias("_rows"),
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in partition_by],
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        *([F.sum("_rows").over(Window.partitionBy(*partition_by)).alias(size)] if size else []),
    )
    cond = [layout["_part"] == offsets["_o_part"]] + [
        layout[c].eqNullSafe(offsets[f"_o_{c}"]) for c in partition_by
    ]
    joined = layout.join(offsets, cond, "inner")
    position = F.col("_before") + F.col("_index") - F.col("_first") + 1
    return joined.withColumn(name, position).drop(
        "_part", "_index", "_o_part", "_first", "_before", *[f"_o_{c}" for c in partition_by]
    )
