"""Search a set of query vectors against a whole table, block by block.

Rows and queries are dealt into blocks of bounded size by a hash of their id, and each pair
of a query block and a row block is one group with both sides at hand. A search returns at
most its own best rows for each query, so what is merged afterwards stays small.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS, QUERIES = 4096, 4096
# (query ids, query vectors, row ids, row vectors) -> (query positions, row positions, scores)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows whose vector is neither null nor empty and has only finite components."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.filter(
        "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('Infinity'))"
    )


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    size = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def sure_bound(query_id: np.ndarray, query: np.ndarray, known_id: np.ndarray, known: np.ndarray, most: int) -> np.ndarray:
    """Each query's ``most``-th best product among known rows, itself left out: no worse row can be in its result."""
    if len(known) <= most:
        return np.full(len(query), -np.inf)
    fitted = np.zeros((len(known), max(query.shape[1], known.shape[1])))
    fitted[:, : known.shape[1]] = known
    product = query @ fitted[:, : query.shape[1]].T
    product[query_id[:, None] == known_id] = -np.inf
    return np.partition(product, -most, axis=1)[:, -most]


def nearest(queries: DataFrame, rows: DataFrame, search: Search, most: int, score_type: str) -> DataFrame:
    """The ``most`` best rows that ``search`` finds for each query: query_id, rank from 1, vec_id, score.

    Both tables have ``id`` and ``vector``. Higher scores are better; ties go to the smaller id.
    """
    per_rows, per_queries = max(1, -(-rows.count() // ROWS)), max(1, -(-queries.count() // QUERIES))
    left = queries.select(
        "id", "vector", F.expr(f"pmod(xxhash64(id), {per_queries}) * {per_rows}").alias("at"),
        F.explode(F.sequence(F.lit(0), F.lit(per_rows - 1))).alias("other"),
    ).selectExpr("at + other cell", "id", "vector")
    right = rows.select(
        "id", "vector", F.expr(f"pmod(xxhash64(id), {per_rows})").alias("at"),
        F.explode(F.sequence(F.lit(0), F.lit(per_queries - 1))).alias("other"),
    ).selectExpr(f"at + other * {per_rows} cell", "id", "vector")
    kind = {"long": pa.int64(), "double": pa.float64()}[score_type]

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = (np.empty(0, int), np.empty(0, int), np.empty(0))
        query_id, row_id = asked.column("id").to_numpy(), held.column("id").to_numpy()
        if len(query_id) and len(row_id):
            width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (asked, held))
            found = search(query_id, matrix(asked.column("vector"), width), row_id, matrix(held.column("vector"), width))
            order = np.lexsort((row_id[found[1]], -found[2], found[0]))
            found = tuple(part[order] for part in found)
            place = np.arange(len(order)) - np.searchsorted(found[0], found[0])
            found = tuple(part[place < most] for part in found)
        return pa.table({"query_id": query_id[found[0]], "vec_id": row_id[found[1]], "score": pa.array(found[2]).cast(kind)})

    best = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score"
    )
