"""Merkle manifest of a table: one digest for the whole, and for every row a proof that it belongs to it.

Rows are leaves of a tree for each group (a language, say), in a given order. Every eight
consecutive nodes become one node, until one is left; the roots of all groups form a tree in
the same way. A row's place, written in octal digits, names its way up: grouping one digit
away after the other nests the nodes of a block of 4096 places into one row, whatever the
size of the table. Roots of blocks are leaves of the next tier of blocks. On the way down
each block meets the siblings above it and is opened level by level, which gives every leaf
its proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators.ranking import sequence_number
from verdant.session import shared_dir

LEVELS = 4  # octal digits grouped away within a block
BLOCK = 8**LEVELS
PATH = "array<struct<before: string, after: string>>"


def digest(*columns: Column | str) -> Column:
    """SHA-256 of a row as hexadecimal text: each value as its UTF-8 byte count, a colon and itself, null as a dash."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row for each block: ``tree, size, block, digest`` and the nested ``children``.

    ``nodes`` has ``tree``, ``size`` (nodes of the tree), ``place`` (from 0), ``digest`` and ``held``.
    A level of one node is left as it is: its tree has ended there.
    """
    digits = [f"digit_{i}" for i in range(LEVELS)]
    rows = nodes.withColumns(
        {name: F.shiftright("place", 3 * i).bitwiseAND(7) for i, name in enumerate(digits)}
        | {"block": F.shiftright("place", 3 * LEVELS)}
    ).repartition("tree", "block")
    inner = "held"
    for level, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(digit, "digest", inner)))
        rows = rows.groupBy("tree", "size", "block", *digits[level + 1 :]).agg(run.alias("children"))
        joined = F.array_join("children.digest", "")
        rows = rows.withColumn("digest", F.when(F.col("size") > 8**level, F.sha2(joined, 256)).otherwise(joined))
        inner = "children"
    return rows


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of their roots and so on, up to one block for each tree."""
    tiers = []
    while True:
        tiers.append(_rolled_up(nodes).checkpoint())
        if tiers[-1].filter(F.col("size") > BLOCK).isEmpty():
            return tiers
        nodes = tiers[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "digest",
            F.struct("tree", "block").alias("held"),
        )


def _opened(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of all blocks: ``held, digest, path, subroot, root``.

    ``above`` has the path from each block's root upwards. A block and its path meet by grouping
    on their common key, two rows to a group.
    """
    both = blocks.select("tree", "block", "size", "children").unionByName(above, allowMissingColumns=True)
    kept = ["size", "path", "subroot", "root"]
    rows = both.groupBy("tree", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ["children", *kept]])
    for level in reversed(range(LEVELS)):
        rows = rows.select(*kept, F.col("children.digest").alias("run"), F.posexplode("children").alias("at", "child"))
        siblings = F.struct(
            F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("before"),
            F.array_join(F.slice("run", F.col("at") + 2, F.lit(8)), "").alias("after"),
        )
        longer = F.when(F.col("size") > 8**level, F.concat(F.array(siblings), "path")).otherwise(F.col("path"))
        rows = rows.withColumn("path", longer).select(*kept, "child.*")
    return rows


def proofs(rows: DataFrame, group: str, order: str, leaf: str, keep: Sequence[str] = ()) -> DataFrame:
    """For every row its ``leaf``, ``subroot`` (its group's root), ``root`` and ``path``, beside the columns ``keep``.

    ``leaf`` holds the row's digest. Leaves of a ``group`` ascend by ``order``, nulls first, rows equal in it by
    digest; groups ascend by their value, nulls first, texts by their UTF-8 bytes. ``path`` lists the digests
    before and after the node in its run, on each level from the leaf to the root. A table
    without rows gives none. Columns in ``keep`` need other names than these five.
    """
    shared_dir(rows.sparkSession)
    held = F.struct(*[F.col(c) for c in keep]) if keep else F.struct(F.lit(0))
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), held.alias("held"))
    leaves = leaves.checkpoint()  # texts are read and digested once
    ranked = sequence_number(leaves, [F.asc_nulls_first("order"), F.asc("digest")], ["tree"], "place", "size")
    lower = _tiers(ranked.withColumn("place", F.col("place") - 1))
    groups = sequence_number(lower[-1].select("tree", "digest"), [F.asc_nulls_first("tree")], name="place", size="size")
    upper = _tiers(groups.select(
        F.lit(0).alias("tree"), "size", (F.col("place") - 1).alias("place"), "digest",
        F.struct("tree", F.lit(0).cast("long").alias("block")).alias("held"),
    ))
    above = upper[-1].select(
        "tree", "block", F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root")
    )
    for tier in reversed(upper):
        above = _opened(tier, above).select("held.*", "path", F.col("digest").alias("subroot"), "root")
    for tier in reversed(lower[1:]):
        above = _opened(tier, above).select("held.*", "path", "subroot", "root")
    opened = _opened(lower[0], above)
    return opened.select(*[F.col(f"held.{c}") for c in keep], F.col("digest").alias("leaf"), "subroot", "root", "path")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that ``leaf`` leads to along ``path``: the manifest's own root if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(path: Column | str) -> Column:
    """One digest over all siblings of ``path``, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
