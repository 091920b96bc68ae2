"""The line field against sums over all labellings, and learning of plain cases. All texts are made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from verdant.llm import line_quality
from verdant.llm.optimise import minimise


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(0)
    moves = rng.normal(size=(2, 2))
    lengths = [1, 4, 3]
    first = np.concatenate([[0], np.cumsum(lengths)])
    good = rng.normal(size=first[-1])
    ahead, back, total = line_quality.forward_backward(good, first, moves)
    found = np.exp(ahead[:, 1] + back[:, 1] - np.repeat(total, lengths))
    for a, b in zip(first, first[1:]):
        chance = {}
        for labels in itertools.product((0, 1), repeat=b - a):
            score = sum(good[a + i] for i, y in enumerate(labels) if y)
            chance[labels] = np.exp(score + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
        for i in range(b - a):
            expected = sum(v for k, v in chance.items() if k[i]) / sum(chance.values())
            assert found[a + i] == pytest.approx(expected)


def test_gradient_search_finds_the_minimum():
    found = minimise(lambda x: (((x - [1, 2]) ** 4).sum() + (x**2).sum(), 4 * (x - [1, 2]) ** 3 + 2 * x), np.zeros(2))
    assert np.abs(4 * (found - [1, 2]) ** 3 + 2 * found).max() < 1e-2


def test_lines_of_odd_texts():
    features, first, size = line_quality.line_features(pa.array([None, "", "a\n\nbb\n", "x x x"]))
    assert first.tolist() == [0, 1, 2, 6, 7] and size.tolist() == [0, 0, 1, 0, 2, 0, 5]
    assert np.isfinite(features).all()
    assert line_quality.line_features(pa.array([], pa.string()))[1].tolist() == [0]


def test_learns_plain_cases_and_scores_odd_rows(spark):
    good = [(i, f"A calm line about rivers {i}.\nAnother line follows it, number {i}.", 1) for i in range(60)]
    bad = [(i, f"### $$$ {i} %%%\n&&& *** ### {i}", 0) for i in range(60, 100)]
    labelled = spark.createDataFrame([*good, *bad, (200, None, 1), (201, "x", None)], "doc_id long, text string, label int")
    model = line_quality.fit_quality(labelled.drop("label"), labelled.drop("text"))
    rows = [("A plain line about lakes.\nA second one.",), ("&&& ### $$$ 5\n%%%",), (None,), ("",), ("word " * 30_000,)]
    docs = spark.createDataFrame(rows, "text string")
    score = [r[0] for r in docs.select(line_quality.quality_score("text", model)).collect()]
    assert score[0] > 0.7 > 0.3 > score[1] and score[2] == score[3] and all(0 <= s <= 1 for s in score)
    lines = docs.select(line_quality.line_probabilities("text", model)).collect()
    assert [len(r[0]) for r in lines] == [2, 2, 1, 1, 1]


def test_without_labels_every_text_scores_half(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    model = line_quality.fit_quality(empty, empty)
    docs = spark.createDataFrame([("a",), ("b\nc",)], "text string")
    assert [r[0] for r in docs.select(line_quality.quality_score("text", model)).collect()] == pytest.approx([0.5, 0.5])
