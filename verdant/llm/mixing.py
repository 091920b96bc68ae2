"""Mix sources to target weights by drawing fixed-length blocks of words.

Every source's documents are laid end to end and cut into blocks of equal length. Each
output shard draws how many of its slots go to which source from a multinomial
distribution; slots drawn beyond a source's target are handed to sources still short of
theirs, so totals are met exactly. A source's n-th slot takes block ``n`` of a
pseudorandom permutation of its blocks, a new permutation for each pass, so no block is
taken twice before all are taken once. Slots and blocks then meet in a join on the index.

The draw is a table of shards by sources (its size does not depend on the documents);
slots are numbers of a Spark range, each resolved on its own, so a source with a third of
all words is spread as evenly as any other. Sources must be few enough to list, some
thousands. The same rows and seed give the same mix, however the input is split into tasks:
a document's place follows from its id, source and text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.row_numbers import numbered, unused_name
from verdant.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_ROWS = 512


def target_sizes(sizes: Sequence[int], weights: Sequence[int] = (1, 2, 3), most: int = 3) -> list[float]:
    """Share the sum of ``sizes`` by weight (repeating), no source above ``most`` times its size; excess is reshared."""
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i % len(weights)] for i in open_)
        full = {i for i in open_ if unit * weights[i % len(weights)] > most * sizes[i]}
        for i in full or open_:
            target[i] = float(most * sizes[i]) if full else unit * weights[i % len(weights)]
        left -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return target


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1 for each key, by a Feistel network walked until in range."""
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), np.uint64(1))
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        bits, salt = half[todo], key[todo].astype(np.uint64)
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left, right = out[todo] >> bits, out[todo] & mask
        for turn in range(4):
            mixed = (right + salt * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[todo] = left << bits | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Draw:
    """Which source and block each slot of the mix takes."""

    counts: np.ndarray  # slots drawn by shard (row) and source (column)
    wanted: np.ndarray  # slots each source shall fill
    blocks: np.ndarray  # blocks each source has
    seed: int

    def resolve(self, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(shard, source number, block) of each slot number."""
        ends = np.cumsum(self.counts)
        cell = np.searchsorted(ends, slot, "right")
        shard, source = np.divmod(cell, self.counts.shape[1])
        before = np.cumsum(self.counts, axis=0) - self.counts
        turn = before[shard, source] + slot - (ends - self.counts.ravel())[cell]
        drawn = self.counts.sum(axis=0)
        over, under = np.maximum(drawn - self.wanted, 0), np.maximum(self.wanted - drawn, 0)
        spare = turn >= self.wanted[source]
        place = (np.cumsum(over) - over)[source[spare]] + turn[spare] - self.wanted[source[spare]]
        heir = np.searchsorted(np.cumsum(under), place, "right")
        source[spare], turn[spare] = heir, drawn[heir] + place - (np.cumsum(under) - under)[heir]
        held = self.blocks[source]
        key = (source * 1009 + turn // held) * 1000003 + self.seed
        return shard, source, permute(turn % held, held, key)


def draw(targets: Sequence[float], sizes: Sequence[int], blocks: Sequence[int], shards: int, seed: int) -> Draw:
    """Draw source counts for every shard; blocks wanted follow from a source's mean block length."""
    held = np.array(blocks, np.int64)
    wanted = np.array([round(t * b / s) if s else 0 for t, s, b in zip(targets, sizes, blocks)], np.int64)
    total = int(wanted.sum())
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    counts = np.random.default_rng(seed).multinomial(room, wanted / max(total, 1)) if total else np.zeros((shards, len(held)), int)
    return Draw(counts, wanted, held, seed)


def mix(
    docs: DataFrame, block_words: int = 128, shards: int = 64, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", row_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs``; returns (documents, pieces).

    ``documents`` has every input row with ``row`` (a number for it), ``size`` in words,
    ``source_size`` and its source's ``target``. ``pieces`` has one row for each part of a
    document that a slot takes: ``shard``, ``slot``, ``row``, ``first`` (its first word, from
    0) and ``words``. Null sources form one source, the last. Texts without words have size
    0 and no piece. Repeated ids are documents of their own. ``row_col`` names a column that
    already numbers the rows, for callers that look rows up again.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    sized = docs.select(
        row.alias("row"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"),
        F.xxhash64(id_col, text_col).alias("place"),
    ).checkpoint()
    per_source = {r.source: (r.n, r.rows) for r in sized.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    names = sorted((s for s in per_source if s is not None)) + [None] * (None in per_source)
    sizes = [per_source[s][0] for s in names]
    targets = target_sizes(sizes, weights, most)
    facts = spark.createDataFrame(
        [(i, s, n, t) for i, (s, n, t) in enumerate(zip(names, sizes, targets))],
        "number int, name string, source_size long, target double",
    )
    known = sized.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name")))  # one row for each source
    chunks = max(1, -(-sum(rows for _, rows in per_source.values()) // CHUNK_ROWS))
    placed = known.filter("size > 0").select(
        "row", "id", "number", "size", "place", F.pmod("place", F.lit(chunks)).alias("chunk")
    )
    lengths = placed.groupBy("number", "chunk").agg(F.ceil(F.sum("size") / block_words).alias("own_blocks"))
    earlier = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    lengths = lengths.select(
        "number", "chunk", "own_blocks", F.coalesce(F.sum("own_blocks").over(earlier), F.lit(0)).alias("base")
    ).checkpoint()
    held = {r.number: r.n for r in lengths.groupBy("number").agg(F.sum("own_blocks").alias("n")).collect()}
    plan = draw(targets, sizes, [held.get(i, 0) for i in range(len(names))], shards, seed)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            shard, source, block = plan.resolve(slot)
            arrays = [pa.array(shard.astype(np.int32)), batch.column(0), pa.array(source.astype(np.int32)), pa.array(block)]
            yield pa.RecordBatch.from_arrays(arrays, ["shard", "slot", "number", "block"])

    taken = spark.range(int(plan.wanted.sum())).mapInArrow(slots, "shard int, slot long, number int, block long")
    so_far = Window.partitionBy("number", "chunk").orderBy("place", "id", "size", "row")  # rows equal but for their number may swap
    ends = placed.withColumn("end", F.sum("size").over(so_far)).join(lengths, ["number", "chunk"])
    begin = "(end - size)"
    parts = ends.selectExpr(
        "row", "number", "end", "size", "base", f"explode(sequence({begin} div {block_words}, (end - 1) div {block_words})) at"
    ).selectExpr(
        "row", "number", "base + at block", f"greatest({begin}, at * {block_words}) - {begin} first",
        f"least(end, (at + 1) * {block_words}) - greatest({begin}, at * {block_words}) words",
    )
    return known.select("row", "id", "size", "source_size", "target"), taken.join(parts, ["number", "block"]).select(
        "shard", "slot", "row", "first", "words"
    )


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """One row for each document: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and the words ``taken``."""
    documents, pieces = mix(docs, **options)
    taken = pieces.groupBy(F.col("row").alias("of")).agg(F.sum("words").alias("taken"))
    return documents.join(taken, documents["row"] == taken["of"], "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: one row for each piece taken, with the columns of ``docs``.

    ``text`` is the piece as it stands in the document, ``n_chars`` (where there is such a
    column) its length; other columns are copied. Every row is a document of its own, also
    where ids are null or repeated.
    """
    row, cuts_col, piece = (unused_name(docs, name) for name in ("_row", "_cuts", "_piece"))
    keyed = numbered(docs, row)
    _, pieces = mix(keyed, row_col=row, **options)
    cuts = pieces.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("first", "words")).alias(cuts_col))  # bounded by ``most`` passes

    def cut(text: pa.Array, where: pa.Array) -> pa.Array:
        out = []
        for whole, spans in zip(text.to_pylist(), where.to_pylist()):
            at = [m.span() for m in re.finditer(WORD, whole)]
            out.append([whole[at[s["first"]][0] : at[s["first"] + s["words"] - 1][1]] for s in spans])
        return pa.array(out, pa.list_(pa.string()))

    pieces_of = F.arrow_udf(cut, "array<string>").asNondeterministic()
    shown = keyed.join(cuts, row).withColumn(piece, pieces_of("text", cuts_col)).withColumn(piece, F.explode(piece))
    change = {"text": F.col(piece), "n_chars": F.length(piece).cast("long")}
    return shown.select(*[change[c].alias(c) if c in change else F.col(c) for c in docs.columns])
