"""The ordinal fit and severity of whole texts. All texts and the insult words are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from verdant.llm import toxicity


def graded(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        grade = rng.choice([0, 0, 0, 1, 2])
        insults = {0: [], 1: ["grubber"], 2: ["grubber", "blorkish", "blorkly"]}[grade]
        words = [f"word{rng.randrange(60)}"[:4] + rng.choice("abcdefgh") * 3 for _ in range(40)] + insults
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade))
    return spark.createDataFrame([*rows, (900, None, 0), (901, "no grade", None)], "doc_id long, text string, grade int")


def test_severity_rises_with_the_grade(spark):
    rows = graded(spark)
    model = toxicity.fit_severity(rows.drop("grade"), rows.drop("text"), max_features=200)
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    texts = ["calm words", "Calm GRUBBER, words", "grubber blorkish blorkly", None, "", "calm " * 40_000 + "grubber"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [r[0] for r in docs.orderBy("doc_id").select(toxicity.expected_severity("text", model)).collect()]
    assert found[0] < 0.5 < found[1] < 1.5 < found[2] <= 2
    assert found[3] == found[4] == pytest.approx(found[0], abs=0.01) and found[5] == pytest.approx(found[1], abs=0.01)


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    rows, columns = np.repeat(np.arange(50), 3), rng.integers(0, 8, 150)
    weights, cuts = toxicity.fit_ordinal(rows, columns, np.arange(50) % 4, 8)
    total = np.bincount(rows, weights[columns], 50)

    def loss(w, c):
        edges = np.concatenate([[-np.inf], c, [np.inf]])
        total = np.bincount(rows, w[columns], 50)
        above = 1 / (1 + np.exp(total[:, None] - edges))
        return -np.log(np.diff(above)[np.arange(50), np.arange(50) % 4]).sum() + 0.05 * w @ w

    best = loss(weights, cuts)
    assert np.isfinite(total).all() and (np.diff(cuts) > 0).all()
    for i in range(8):
        for step in (-0.05, 0.05):
            assert loss(weights + step * (np.arange(8) == i), cuts) >= best - 1e-3


def test_one_grade_or_no_rows_give_no_severity(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for grades in ([], [(1, 1)]):
        model = toxicity.fit_severity(docs, spark.createDataFrame(grades, "doc_id long, grade int"))
        assert [r[0] for r in docs.select(toxicity.expected_severity("text", model)).collect()] == [0, 0]
    assert len(model.severity(pa.array([], pa.string()))) == 0
