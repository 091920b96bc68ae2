"""Exact top-k search by inner product over integer vectors.

Vectors are processed by falling length. All are rotated onto the singular vectors of the
longest ones, which gathers most of a product in its first terms; the rest is at most the
product of the two remaining lengths (Cauchy-Schwarz). Whatever cannot reach a query's
k-th best score so far is passed over; queries with rows left get their products as one
matrix. Every block starts from the k-th best score among the longest vectors of the whole
table, a sample of bounded size. Rotation and bounds only decide what is looked at: scores
are exact integer products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.vector_blocks import finite_vectors, nearest, sure_bound

LEAD = 16  # terms of the product summed before the bound is tried
STEP = 256  # vectors tried at once
LONGEST = 1024


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise products of integer-valued matrices; beyond 64 bits they stop at the limits."""
    if len(a) == 0 or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0**53:
        return (a * b).sum(axis=1).astype(np.int64)
    limit = 2**63 - 1
    whole = [sum(int(x) * int(y) for x, y in zip(u, v)) for u, v in zip(a, b)]
    return np.array([max(-limit, min(limit, w)) for w in whole], np.int64)


def pruned_search(most: int, longest_id: np.ndarray, longest: np.ndarray):
    """A block search that knows the table's longest vectors."""
    turn = np.linalg.svd(longest / max(np.abs(longest).max(initial=0), 1), full_matrices=True)[2].T if len(longest) else None

    def search(query_id, query, row_id, row):
        order = np.argsort(-np.linalg.norm(row, axis=1), kind="stable")
        width = query.shape[1]
        bound = sure_bound(query_id, query, longest_id, longest, most)
        basis = turn if turn is not None and len(turn) == width else np.eye(width)
        q, x = query @ basis, row @ basis
        q_rest, x_rest = np.linalg.norm(q[:, LEAD:], axis=1), np.linalg.norm(x[:, LEAD:], axis=1)
        q_size, x_size = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
        top = np.full((len(query), most), -np.inf)
        found = []
        for at in range(0, len(order), STEP):
            part = order[at : at + STEP]
            slack = 1e-9 * q_size * x_size[part[0]] + 1e-6
            open_ = np.flatnonzero(q_size * x_size[part[0]] >= bound - slack)
            if not len(open_):
                break
            reach = q[open_, :LEAD] @ x[part, :LEAD].T + q_rest[open_, None] * x_rest[part]
            near = reach >= (bound - slack)[open_, None]
            near &= query_id[open_, None] != row_id[part]
            hopeful = near.any(axis=1)
            open_, near = open_[hopeful], near[hopeful]
            score = query[open_] @ row[part].T
            near &= score >= (bound - slack)[open_, None]
            i, j = np.nonzero(near)
            found.append((open_[i], part[j]))
            seen = np.concatenate([top[open_], np.where(near, score, -np.inf)], axis=1)
            top[open_] = np.partition(seen, -most, axis=1)[:, -most:]
            bound = np.maximum(bound, top.min(axis=1))
        i, j = (np.concatenate([f[n] for f in found]) if found else np.empty(0, int) for n in (0, 1))
        return i, j, exact_products(query[i], row[j])

    return search


def top_products(table: DataFrame, queries: DataFrame, most: int, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``most`` rows of ``table`` with the highest inner product for each row of ``queries``, itself left out.

    Components are scaled and rounded down to integers first. Returns query_id, rank (from
    1), vec_id and score (long); ties go to the smaller vec_id, queries with fewer candidates
    have fewer rows. Vectors that are null, empty or hold null or non-finite components take
    no part; zero vectors do. Vectors of different lengths meet as if filled up with zeros.
    Ids must be unique.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double")) if scale < 2**31 else F.col("vector")
    rows = finite_vectors(table, id_col, vector_col).withColumn("vector", whole)
    asked = finite_vectors(queries, id_col, vector_col).withColumn("vector", whole)
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.orderBy(size.desc(), "id").limit(LONGEST).collect()
    width = max((len(r.vector) for r in longest), default=0)
    held = np.array([r.vector + [0.0] * (width - len(r.vector)) for r in longest]).reshape(len(longest), width)
    return nearest(asked, rows, pruned_search(most, np.array([r.id for r in longest], np.int64), held), most, "long")
