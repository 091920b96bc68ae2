"""Lexical search against scoring every document. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from verdant.llm import lexical

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    known, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, counts in held:
            m = 10 + 90 * counts.total() * known // total
            score = sum(
                math.floor(1000 * math.log((2 * known + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in set(plain_terms(text)) if t in counts
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("longest, block", [(4096, 8_000_000), (20, 400)])
def test_equals_scoring_every_document(spark, monkeypatch, longest, block):
    monkeypatch.setattr(lexical, "LONGEST", longest)
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical, "BUCKET", 32)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "é", "7", "x") for b in range(40)]

    def text(n):
        return rng.choice([" ", "-", "\n", "\x7f."]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))

    docs = [(i, text(rng.choice([1, 5, 30, 90]))) for i in range(400)]
    docs += [(i + 1000, docs[7][1]) for i in range(30)] + [(docs[3]), (500, None), (501, ""), (502, "?! ·"), (None, docs[9][1]), (503, text(20_000))]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, "nothing like it"), (None, docs[7][1]), (32, "É é9 É")]
    found = lexical.best_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, length int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, 10)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert lexical.best_documents(docs, items).count() == 0
    assert lexical.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
