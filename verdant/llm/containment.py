"""Document fingerprints that tell how much of one text another holds, whatever their sizes.

A fingerprint keeps every hash of five successive words that lies below a fixed fraction of
the range of hashes, so it grows with the text, and fingerprints of parts merge into that of
the whole. Texts with few hashes there keep their smallest ones instead, which merge as well.
Two fingerprints are compared where both are complete: below the lower of their limits.

A fingerprint is the rising list of its 64-bit hashes, in hexadecimal digits with spaces
between. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
FRACTION = 1 / 16
LEAST = 32  # hashes that a text keeps if it has so many
SLICE = 500  # texts hashed together

_LIMIT = int(FRACTION * 2**64)
_LIMIT_HEX = f"{_LIMIT:016x}"
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread sums of word hashes evenly over 64 bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes, rising; for one text's hashes sorting takes less time than the table that np.unique fills."""
    hashes = np.sort(hashes)
    return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]


def shingle_hashes(column: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, rising. Fewer than five words are one shingle, no word is none."""
    parts = pc.ascii_split_whitespace(column.cast(pa.large_string()).fill_null(""))
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    held = pc.greater(pc.binary_length(words), 0)
    words, rows = words.filter(held).dictionary_encode(), rows.filter(held).to_numpy()
    known = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    known = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    count = len(rows)
    word = np.append(known[words.indices.to_numpy()], np.zeros(SHINGLE, np.uint64))
    row = np.append(rows, np.full(SHINGLE, -1))
    total = np.zeros(count, np.uint64)
    for turn in range(SHINGLE):
        total += np.where(row[turn : turn + count] == rows, word[turn : turn + count] * _ODD[turn], np.uint64(0))
    whole = row[SHINGLE - 1 : SHINGLE - 1 + count] == rows
    ends = np.searchsorted(rows, np.arange(len(column) + 1))
    few = np.flatnonzero((np.diff(ends) > 0) & (np.diff(ends) < SHINGLE))
    whole[ends[few]] = True
    hashes, ends = _mixed(total[whole]), np.append(0, np.cumsum(whole))[ends]
    return [_distinct(hashes[a:b]) for a, b in zip(ends, ends[1:])]


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text; null and wordless texts have an empty one."""

    def run(column: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(column), SLICE):
            for hashes in shingle_hashes(column.slice(at, SLICE)):
                kept = hashes[: max(LEAST, int(np.searchsorted(hashes, np.uint64(_LIMIT))))]
                found.append(kept.astype(">u8").tobytes().hex(" ", 8))
        return pa.array(found, pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(text)


def merged(one: Column | str, other: Column | str) -> Column:
    """The fingerprint of two texts together, from those of both."""
    both = F.array_sort(F.array_remove(F.array_union(F.split(one, " "), F.split(other, " ")), ""))
    return F.array_join(F.filter(both, lambda h, i: (i < LEAST) | (h < _LIMIT_HEX)), " ")


def _share(one: str, other: str) -> float:
    """Containment of two fingerprints, in the hashes up to the lower of the limits to which they are complete."""
    if one == other:
        return 1.0
    hashes = [np.frombuffer(bytes.fromhex(p), ">u8").astype(np.uint64) for p in (one, other)]
    limit = min(max(int(h[-1]), _LIMIT) if len(h) >= LEAST else 2**64 - 1 for h in hashes)
    a, b = (h[: np.searchsorted(h, np.uint64(limit), "right")] for h in hashes)
    smaller = min(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / smaller if smaller else 0.0


def containment(one: Column | str, other: Column | str) -> Column:
    """The share of the smaller text's shingles that the other text holds too, from 0 to 1, by their fingerprints.

    Equal fingerprints give 1, also empty ones. Where the smaller text has no hash that both
    fingerprints would keep, nothing in common is known and the result is 0. Null counts as empty.
    """

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_share(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(one, other)
