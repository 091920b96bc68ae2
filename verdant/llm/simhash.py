"""SimHash near-duplicate groups, found through the codewords of a covering code.

A document's fingerprint has 64 bits: each bit is the majority of that bit over the
XXH64 hashes of all word shingles, repeats included. Two documents are linked when
their fingerprints differ in at most four bits; groups are connected components.

How links are found. The 64 bits are cut into three segments of 21 or 22 bits. Four
differing bits leave at least one segment with at most one of them. In each segment the
anchors are the words whose first 15 bits are a codeword of the [15, 11] Hamming code;
every segment value lies within covering radius 1 of exactly one anchor, its home. A
fingerprint with an even number of set bits in the segment is posted to every anchor that is
home to a value at most one bit away (all such anchors lie within covering radius plus
threshold), one with an odd number only to its home. Values one bit apart are never both odd
or both even, so of two linked fingerprints one always meets the other at its home, and only
those meetings are compared.

Scale. Equal fingerprints are collapsed first, so exact copies cost one comparison. An
anchor with many postings is cut into cells of bounded size, and a cell returns a
spanning forest of its links, never all pairs. Components are closed by joins on the
forest's edges, with lineage cut through the shared checkpoint folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.session import shared_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
CODE_BITS = 15
CELL_ROWS = 2048
PART_ROWS = 20_000  # fingerprints posted by one task


def shingle_hashes(text: str | None, shingle_words: int) -> list[int]:
    """XXH64 of every shingle; a text with fewer words is one shingle, one without words has none."""
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())  # bytes.lower changes A-Z only
    if not words:
        return []
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())]


def majority_bits(hashes: list[int]) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``; 0 for none."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype="<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``bits``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter(
                (majority_bits(shingle_hashes(t.as_py(), shingle_words)) for t in batch.column(1)), np.uint64, len(batch)
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, bits long")


def _hamming_homes() -> np.ndarray:
    """For every 15-bit word the nearest codeword: flip the bit that the xor of the set positions names."""
    words = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(words)
    for bit in range(CODE_BITS):
        syndrome ^= ((words >> bit) & 1) * (bit + 1)
    return words ^ np.where(syndrome, 1 << np.maximum(syndrome - 1, 0), 0)


def anchors(bits: np.ndarray, segment: int) -> np.ndarray:
    """The anchors of each fingerprint in one segment: a row for each fingerprint, its home first.

    The later columns hold the homes of the values one bit away; -1 marks repeats.
    """
    start, length = SEGMENTS[segment]
    value = ((bits >> np.uint64(start)) & np.uint64((1 << length) - 1)).astype(np.int64)
    near = np.concatenate([value[:, None], value[:, None] ^ (1 << np.arange(length))], axis=1)
    low = (1 << CODE_BITS) - 1
    found = _hamming_homes()[near & low] | (near & ~low)
    home, rest = found[:, :1], np.sort(found[:, 1:], axis=1)
    rest = np.where((rest == home) | (np.diff(rest, axis=1, prepend=-1) == 0), -1, rest)
    return np.concatenate([home, rest], axis=1)


def postings(bits: np.ndarray, segment: int) -> np.ndarray:
    """``anchors`` without those that another fingerprint's posting makes needless."""
    start, length = SEGMENTS[segment]
    found = anchors(bits, segment)
    odd = np.bitwise_count((bits >> np.uint64(start)) & np.uint64((1 << length) - 1)) % 2 == 1
    found[odd, 1:] = -1
    return found


def _post(distinct: DataFrame) -> DataFrame:
    """One row per fingerprint and anchor; ``home`` marks the fingerprint's own anchor of the segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            node = batch.column(1).to_numpy()
            for segment in range(len(SEGMENTS)):
                found = postings(bits, segment)
                row, column = np.nonzero(found >= 0)
                arrays = [(segment << 22) | found[row, column], bits.view(np.int64)[row], node[row], column == 0]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["anchor", "bits", "node", "home"])

    return distinct.select("bits", "node").mapInArrow(run, "anchor long, bits long, node long, home boolean")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links a-b reduced to one edge per node but the smallest of each group: (node, smallest node of its group)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for side in (x, y, label[x], label[y]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _links(max_bits: int):
    """Compare homes with postings cell by cell; return a spanning forest of the links found."""

    def run(table: pa.Table) -> pa.Table:
        cols = {c: table.column(c).to_numpy() for c in ("cell", "bits", "node", "as_home", "as_post")}
        bits = cols["bits"].view(np.uint64)
        posts = np.flatnonzero(cols["as_post"])
        posts = posts[np.argsort(cols["cell"][posts], kind="stable")]
        homes = np.flatnonzero(cols["as_home"])
        cells = cols["cell"][posts]
        first = np.searchsorted(cells, cols["cell"][homes], "left")
        size = np.searchsorted(cells, cols["cell"][homes], "right") - first
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        stops = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + 1, 1 << 21), "right")
        for lo, hi in zip(stops, [*stops[1:], len(homes)]):
            if lo == hi:
                continue
            n = size[lo:hi]
            left = np.repeat(homes[lo:hi], n)
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            right = posts[np.repeat(first[lo:hi], n) + inner]
            near = (np.bitwise_count(bits[left] ^ bits[right]) <= max_bits) & (left != right)
            x, y = forest(cols["node"][left[near]], cols["node"][right[near]])
            a, b = [*a, x], [*b, y]
        x, y = forest(np.concatenate(a), np.concatenate(b))
        return pa.table({"a": x, "b": y})

    return run


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group near-duplicate documents; one row per document.

    Returns ``id_col``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest id reachable over links, the document's own included. Null, empty and
    wordless texts have fingerprint zero and link like any other. Rows with a null id get
    a fingerprint but no component; a repeated id keeps one row for each input row. Columns
    other than the two named are ignored. ``max_bits`` may be 0 to 4.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("three segments cover at most 4 differing bits")
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = marked.filter("id is not null").groupBy("bits").agg(F.min("id").alias("node")).checkpoint()
    many = distinct.count()
    posted = _post(distinct.repartition(many // PART_ROWS + 1, "bits"))
    busy = (
        posted.groupBy(F.col("anchor").alias("busy"))
        .agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("chunks"))
        .filter("chunks > 1")
        .checkpoint()
    )
    # There are 2**19 anchors whatever the number of documents, so busy ones always fit a broadcast.
    chunked = posted.join(F.broadcast(busy), posted["anchor"] == busy["busy"], "left").selectExpr(
        "anchor", "bits", "node", "home", "coalesce(chunks, 1) chunks", "pmod(xxhash64(bits), coalesce(chunks, 1)) mine"
    )
    meets = chunked.selectExpr(
        "anchor", "bits", "node",
        """inline(transform(sequence(0, chunks - 1), k -> struct(k row, mine col, home and k = mine as_home, true as_post))
           || if(home, transform(filter(sequence(0, chunks - 1), k -> k <> mine), k -> struct(cast(mine as int) row,
           cast(k as bigint) col, true as_home, false as_post)), array()))""",
    )
    bins = max(1, many * 45 // 50_000)
    cells = meets.selectExpr("xxhash64(anchor, row, col) cell", "bits", "node", "as_home", "as_post")
    links = (
        cells.withColumn("bin", F.expr(f"pmod(cell, {bins})"))
        .groupBy("bin")
        .applyInArrow(_links(max_bits), "a long, b long")
    )
    groups = connected_components(links)
    named = distinct.join(groups, distinct["node"] == groups["id"], "left").select(
        F.col("bits").alias("of"), F.coalesce("component", "node").alias("component")
    ).checkpoint()
    return marked.join(named, marked["bits"] == named["of"], "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.expr("if(id is null, null, component)").alias("component_id"),
    )
