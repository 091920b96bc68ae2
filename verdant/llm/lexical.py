"""Documents that best match each item of a query set, by an exact integer lexical score.

A document is a vector of impacts, one for each term that any item uses, and an item is a
vector of term weights; the score is their product. Vectors are taken in falling order of
length, in buckets. By the Cauchy-Schwarz inequality no vector of a bucket scores above the
item's length times the longest vector's, so a whole bucket is skipped once an item has
better documents. In the other buckets the item's rarest terms are summed first, with the
same bound for all the rest, and only what can still reach the result is scored exactly.

Terms are runs of digits, ASCII letters and all characters beyond ASCII; only A to Z are
lower-cased. A weight is floor(1000 ln((2 N + 2) / (2 df + 1))), an impact
10^9 tf div (1000 tf + 8 m) with m = 10 + 90 n N div L: N documents have terms, L is the
number of all their terms, n that of the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.arrow_text import utf8
from verdant.session import shared_dir

BUCKET = 1024  # vectors judged together
LONGEST = 4096  # about as many of the longest vectors are searched first, for scores that all others must reach
FOCUS = 6  # terms summed before the bound on the rest
BLOCK_BYTES = 8_000_000  # text of the items handled in one pass over the documents

_byte = np.arange(256)
_LETTER = (_byte >= 65) & (_byte <= 90)
_KEPT = _LETTER | (_byte >= 128) | ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 97) & (_byte <= 122))
_SPELT = np.where(_KEPT, _byte + 32 * _LETTER, 32).astype(np.uint8)  # separators become spaces


def terms(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of the texts: the row of each, and the terms."""
    flat, offsets = utf8(column)
    spelt = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_SPELT[flat]))
    parts = pc.ascii_split_whitespace(spelt)
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    held = pc.greater(pc.binary_length(words), 0)
    return rows.filter(held).to_numpy(), words.filter(held)


def _vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """For each document ``n``, its number of terms, and the numbers and frequencies of those in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                part = batch.slice(at, BUCKET)
                rows, words = terms(part.column(1))
                number = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
                used = number >= 0
                key, times = np.unique(rows[used] * len(vocabulary) + number[used], return_counts=True)
                ends = pa.array(np.searchsorted(key, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (key % max(len(vocabulary), 1), times)]
                n = pa.array(np.bincount(rows, minlength=len(part)))
                yield pa.RecordBatch.from_arrays([part.column(0), n, *lists], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def _best(vectors: DataFrame, items: list[np.ndarray], weight: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """The k best documents of each item within each task, if they score at least ``least`` and above 0."""
    items = [i[np.argsort(-weight[i], kind="stable")] for i in items]
    length = np.array([math.sqrt((weight[i].astype(float) ** 2).sum()) for i in items])
    rest = np.array([math.sqrt((weight[i[FOCUS:]].astype(float) ** 2).sum()) for i in items])
    slack = 1 + 1e-9  # for the rounding of lengths

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.maximum(least, 1)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                ids, size, numbers, impacts = batch.slice(at, BUCKET).columns
                ids, size = ids.to_numpy(), size.to_numpy() * slack
                open_items = np.flatnonzero(length * size.max() >= floor)
                if not len(open_items):
                    continue
                row, number = pc.list_parent_indices(numbers).to_numpy(), pc.list_flatten(numbers).to_numpy()
                order = np.argsort(number, kind="stable")
                row, impact = row[order], pc.list_flatten(impacts).to_numpy()[order]
                ends = np.searchsorted(number[order], np.arange(len(weight) + 1))
                for item in open_items:
                    first, square = np.zeros(len(ids)), np.zeros(len(ids))
                    for t in items[item][:FOCUS]:
                        where, held = row[ends[t] : ends[t + 1]], impact[ends[t] : ends[t + 1]].astype(float)
                        first[where] += weight[t] * held
                        square[where] += held * held
                    bound = first + rest[item] * np.sqrt(np.maximum(size * size - square, 0))
                    likely = np.flatnonzero(bound * slack >= floor[item])
                    if not len(likely):
                        continue
                    score = np.zeros(len(ids), np.int64)
                    for t in items[item]:
                        score[row[ends[t] : ends[t + 1]]] += weight[t] * impact[ends[t] : ends[t + 1]]
                    likely = likely[score[likely] >= floor[item]]
                    scores, found = np.append(best[item][0], score[likely]), np.append(best[item][1], ids[likely])
                    top = np.lexsort((found, -scores))[:k]
                    best[item] = scores[top], found[top]
                    if len(top) == k:
                        floor[item] = max(floor[item], scores[top[-1]])
        item = np.repeat(np.arange(len(items)), [len(s) for s, _ in best])
        scores, found = (np.concatenate([b[i] for b in best] + [np.empty(0, np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(found), pa.array(scores)], ["item", "doc_id", "score"])

    found = vectors.select("doc_id", "length", "terms", "impacts").mapInArrow(run, "item int, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    return ranked.filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, texts: pa.Array, k: int) -> DataFrame:
    """``item`` (its place in ``texts``), ``rank``, ``doc_id`` and ``score``."""
    rows, words = terms(texts)
    words = words.dictionary_encode()
    numbers = words.indices.to_numpy()
    items = [np.unique(numbers[a:b]) for a, b in zip(*[np.searchsorted(rows, np.arange(len(texts)) + i) for i in (0, 1)])]
    vectors = _vectors(docs, words.dictionary).checkpoint()
    known, total = vectors.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(words.dictionary))
    for term, times in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = times
    weight = np.array([math.floor(1000 * math.log((2 * known + 2) / (2 * df + 1))) for df in holding], np.int64)
    impact = f"transform(times, t -> (1000000000L * t) div (1000L * t + 8 * (10 + (90 * n * {known}L) div {total}L)))"
    vectors = vectors.filter("doc_id is not null and size(terms) > 0").withColumn("impacts", F.expr(impact))
    vectors = vectors.withColumn("length", F.expr("sqrt(aggregate(impacts, 0D, (a, x) -> a + double(x) * x))"))
    none = np.zeros(len(items), np.int64)
    shortest = vectors.agg(F.percentile_approx("length", max(0.0, 1 - LONGEST / max(known, 1)))).first()[0] or 0.0
    least = none.copy()
    for item, score in _best(vectors.filter(F.col("length") >= shortest), items, weight, none, k).filter(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    return _best(vectors.sortWithinPartitions(F.desc("length")), items, weight, least, k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ascending id. Items are taken in blocks
    of bounded size, each with one pass over the documents. Null and wordless texts match
    nothing. Documents with a null id count for the statistics but cannot be found; rows with
    a repeated id are found one by one. A repeated item has its ranks repeated.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        held = items.filter(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).toArrow().combine_chunks()
        if len(held):
            ids, texts = held.column("item_id").to_pylist(), held.column("text").combine_chunks()
            names = spark.createDataFrame(list(enumerate(ids)), "item int, item_id long")
            best = _search_block(docs, texts, k).join(F.broadcast(names), "item")
            found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found
