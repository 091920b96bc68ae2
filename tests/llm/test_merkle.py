"""Merkle proofs against a plain recursive tree. All rows are made up for the test."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from verdant.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """Root and, for each node, its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            paths[i] += run[: place % 8] + run[place % 8 + 1 :]
        at = [place // 8 for place in at]
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_manifest(rows):
    """(id, text) -> (leaf, subroot, root, digest of the siblings)."""
    def key(r):
        return (r[1] is not None, (r[1] or "").encode())

    groups = []
    for _, members in groupby(sorted(rows, key=key), key):
        members = sorted(members, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r[0], r[2])))
        groups.append((members, *plain_tree([plain_leaf(r[0], r[2]) for r in members])))
    root, tops = plain_tree([g[1] for g in groups])
    return sorted(
        (plain_leaf(r[0], r[2]), subroot, root, h(*path, *top))
        for (members, subroot, paths), top in zip(groups, tops)
        for r, path in zip(members, paths)
    )


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    sizes = {"en": 75, "de": 9, "": 8, None: 3, "fr": 1, "éa": 2, **{f"l{i}": 1 for i in range(6)}}
    rows = [(i * 7 % 1000, lang, f"text {i}") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", None), (None, "en", "x"), (5, "de", ""), (5, "de", ""), (6, "fr", "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", merkle.digest("doc_id", "text"))
    found = merkle.proofs(docs, "lang", "doc_id", "leaf", keep=["doc_id"])
    found = found.withColumn("sum", merkle.proof_digest("path")).withColumn("up", merkle.folded("leaf", "path")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r["sum"]) for r in found) == plain_manifest(rows)
    assert all(r.up == r.root for r in found)


def test_changed_row_leads_to_another_root(spark):
    docs = spark.range(20).selectExpr("id", "'en' lang", "'Some text' text", "1 tree", "2 place")
    leaves = docs.withColumn("leaf", merkle.digest("id", "text")).withColumn("other", merkle.digest("id", F.lower("text")))
    found = merkle.proofs(leaves, "lang", "id", "leaf", keep=["id", "other", "tree", "place"])
    assert found.filter(merkle.folded("other", "path") == F.col("root")).count() == 0
    assert found.select("tree", "place").distinct().collect() == [(1, 2)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.proofs(docs, "lang", "doc_id", "leaf").count() == 0
