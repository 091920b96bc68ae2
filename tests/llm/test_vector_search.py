"""Vector searches against brute force. Vectors are random and made up for the test."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest

from verdant.llm import inner_products, permutation_index, vector_blocks


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "ROWS", 150)
    monkeypatch.setattr(vector_blocks, "QUERIES", 20)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 24)) * rng.lognormal(size=(600, 1))
    vectors[100:160] = vectors[100]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1010, []), (1020, [None] * 24), (1030, [math.nan] * 24), (1040, [math.inf] * 24), (1050, [0.0] * 24)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute(rows, queries, most):
    out = set()
    for q in queries:
        scores = sorted((-float(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)
        out |= {(q, n + 1, i) for n, (_, i) in enumerate(scores[:most])}
    return out


def test_integer_products_are_exact(table):
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding)) for r in table.filter("vec_id < 1000 or vec_id = 1050").collect()}
    found = inner_products.top_products(table, table.filter("vec_id % 50 = 0"), 5).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == brute(rows, [i for i in rows if i % 50 == 0], 5)
    assert all(r.score == int(rows[r.query_id] @ rows[r.vec_id]) for r in found)


def test_vectors_of_one_length_take_no_copy_for_each_pair():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1200, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    vectors[:10] = vectors[0]
    ids, asked = np.arange(1200), np.arange(0, 1200, 3)
    search = inner_products.pruned_search(5, ids[:100], vectors[:100])
    tracemalloc.start()
    i, j, score = search(ids[asked], vectors[asked], ids, vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(asked) * inner_products.STEP * 64 * 8 / 2
    product = vectors @ vectors.T
    np.fill_diagonal(product, -np.inf)
    assert (score == product[asked[i], j]).all()
    for n, q in enumerate(asked):
        assert sorted(score[i == n])[-5:] == sorted(product[q])[-5:]


def test_huge_components_stop_at_the_limits():
    big = np.array([[1e30, 1.0]])
    assert inner_products.exact_products(big, big).tolist() == [2**63 - 1]


def test_index_finds_the_neighbours(table):
    rows = {r.vec_id: np.array(r.embedding) for r in table.filter("vec_id < 1000").collect()}
    queries = [i for i in rows if i % 20 == 0]
    found = permutation_index.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10, sample=400).collect()
    assert len(found) == 10 * len(queries)
    true = brute(rows, queries, 10)
    met = {(q, i) for q, _, i in true} & {(r.query_id, r.vec_id) for r in found}
    assert len(met) >= 0.9 * len(true)


@pytest.mark.parametrize("size", [300, 2000, 6000])
def test_the_index_alone_finds_nine_of_ten_neighbours(size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(40, 32))
    vectors = centres[rng.integers(40, size=size)] + 0.7 * rng.normal(size=(size, 32))
    index = permutation_index.fit_index(vectors[:4096], 20)
    ids, asked = np.arange(size), np.arange(0, size, 20)
    i, j, _ = index.search(ids[asked], vectors[asked], ids, vectors)
    met = set(zip(asked[i].tolist(), j.tolist()))
    true = {(q, v) for q, _, v in brute(dict(enumerate(vectors)), asked.tolist(), 20)}
    assert len(met & true) >= 0.9 * len(true)


def test_footrule_equals_its_definition():
    rng = np.random.default_rng(2)
    index = permutation_index.PermutationIndex(rng.normal(size=(12, 5)), 4, math.inf)
    held = index.weights(rng.normal(size=(6, 5)))
    place = np.where(held > 0, 4 - held, 4)
    assert (index.footrule(held, held) == np.abs(place[:, None] - place[None]).sum(axis=2)).all()


def test_small_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.5])], "vec_id long, embedding array<double>")
    for search in (lambda t: permutation_index.nearest_neighbours(t, t), lambda t: inner_products.top_products(t, t, 5)):
        assert {(r.query_id, r.vec_id) for r in search(rows).collect()} == {(0, 20), (20, 0)}
        assert search(rows.limit(0)).count() == 0
