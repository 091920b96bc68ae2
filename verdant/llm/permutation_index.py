"""Approximate nearest neighbours from a permutation index.

A few hundred vectors serve as pivots. Every vector is represented by the ordered list of its
nearest pivots, and posted in the inverted file of each with its place there. A query walks
only the files of its own pivots; what it meets gets the footrule distance between the two
lists, summed up file by file. Vectors within the index's radius are ranked again by their
true inner product.

The radius is fitted on a bounded sample, so that it holds the stated share of true
neighbours there; neighbours in the whole table are closer still. No candidate within it is
left out. Queries that find too few search again within a wider radius, and only those that
still find too few compare all rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.vector_blocks import finite_vectors, nearest, sure_bound
from verdant.session import shared_dir

# Rows that cannot be among the best of this share of the table are not passed on.
BOUND_SHARE = 8  # one row in eight at most, so that small tables are searched by the index as large ones are


@dataclass(frozen=True)
class PermutationIndex:
    """Pivots, the number of nearest ones that represent a vector, and the footrule radius searched."""

    pivots: np.ndarray
    places: int
    radius: float

    def weights(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector (row) and pivot: ``places`` for the nearest pivot, one less for the next, 0 beyond the list."""
        width = self.pivots.shape[1]
        fitted = np.zeros((len(vectors), width))
        fitted[:, : vectors.shape[1]] = vectors[:, :width]
        fitted /= np.maximum(np.linalg.norm(fitted, axis=1, keepdims=True), 1e-300)
        order = np.argsort(-(fitted @ self.pivots.T), axis=1, kind="stable")[:, : self.places]
        out = np.zeros((len(vectors), len(self.pivots)), np.int16)
        np.put_along_axis(out, order, np.arange(order.shape[1], 0, -1, dtype=np.int16)[None], axis=1)
        return out

    def footrule(self, asked: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Footrule distances (queries x vectors) from inverted files: shared pivots lower the greatest distance."""
        k = min(self.places, len(self.pivots))
        out = np.full((len(asked), len(held)), k * (k + 1), np.int16)
        files = [np.flatnonzero(column) for column in held.T]
        posts = [2 * held[file, pivot] for pivot, file in enumerate(files)]
        for near, weights in zip(out, asked):  # one query's distances stay in the processor's cache
            for pivot in np.flatnonzero(weights):
                near[files[pivot]] -= np.minimum(posts[pivot], 2 * weights[pivot])
        return out

    def search(self, query_id, query, row_id, row):
        """Rows within the radius of each query, with their inner products."""
        near = np.ones((len(query), len(row)), bool)
        if np.isfinite(self.radius):
            near = self.footrule(self.weights(query), self.weights(row)) <= self.radius
        i, j = np.nonzero(near & (query_id[:, None] != row_id))
        parts = range(0, len(i), 1 << 18)
        return i, j, np.concatenate([np.empty(0), *((query[i[a : a + (1 << 18)]] * row[j[a : a + (1 << 18)]]).sum(axis=1) for a in parts)])


def fit_index(vectors: np.ndarray, most: int, pivots: int = 256, places: int = 64, recall: float = 0.95) -> PermutationIndex:
    """An index whose radius holds ``recall`` of the ``most`` nearest neighbours within ``vectors``, the sample."""
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = max(1, min(pivots, len(vectors) // 4))
    index = PermutationIndex((vectors / np.maximum(size, 1e-300))[:pivots], places, np.inf)
    held = vectors[pivots:]  # a pivot heads its own list, so pivots would be unlike other queries
    most = min(most, len(held) - 1)
    if most < 1:
        return index
    product = held[:256] @ held.T
    np.fill_diagonal(product, -np.inf)
    true = np.argpartition(-product, most - 1, axis=1)[:, :most]
    weights = index.weights(held)
    distance = np.take_along_axis(index.footrule(weights[:256], weights), true, axis=1)
    return replace(index, radius=float(np.quantile(distance, recall)))


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, most: int = 20, sample: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query the ``most`` nearest rows found, by inner product, itself left out.

    Returns query_id, rank (from 1), vec_id and score (double); ties go to the smaller
    vec_id. Vectors that are null, empty, zero or hold null or non-finite components take no
    part. The index is fitted on ``sample`` rows, those with the smallest hashes of their id.
    Ids must be unique.
    """
    shared_dir(table.sparkSession)
    some = "exists(vector, x -> x <> 0)"
    rows, asked = (finite_vectors(t, id_col, vector_col).filter(some) for t in (table, queries))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    width = max((len(r.vector) for r in chosen), default=1)
    known = np.array([r.vector + [0.0] * (width - len(r.vector)) for r in chosen]).reshape(len(chosen), width)
    known_id, index = np.array([r.id for r in chosen], np.int64), fit_index(known, most)
    total = rows.count()
    part = total // BOUND_SHARE

    def useful(by: PermutationIndex):
        def search(query_id, query, row_id, row):
            i, j, score = by.search(query_id, query, row_id, row)
            kept = score >= sure_bound(query_id, query, known_id[:part], known[:part], most)[i] - 1e-9 * np.abs(score)
            return i[kept], j[kept], score[kept]

        return search

    wider = (index.radius + index.places * (index.places + 1)) / 2
    results, left = [], asked
    for radius in (index.radius, wider, np.inf):
        found = nearest(left, rows, useful(replace(index, radius=radius)), most, "double").checkpoint()
        enough = found.filter(F.col("rank") == min(most, max(total - 1, 1))).select(F.col("query_id").alias("id"))
        short = left.join(enough, "id", "left_anti").checkpoint()
        if radius == np.inf or short.isEmpty():
            results.append(found)
            break
        results.append(found.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(found.columns))
        left = short
    return reduce(DataFrame.unionByName, results)
