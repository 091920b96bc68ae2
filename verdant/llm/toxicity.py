"""Toxicity severity from a cumulative-link ordinal regression over the words of a text.

Severity grades are ordered (0 for harmless, then ever worse). One weight per feature is shared
by all thresholds between grades: P(grade > k) = 1 / (1 + exp(threshold_k - sum of weights)).
The result is the expected severity, the sum of these probabilities over the thresholds.
Features are the distinct lower-cased words of the whole text and beginnings that one or at
least two of them share, so that inflected and compound forms add up. They are matched exactly: a long text
collects no false evidence from hashed buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.optimise import minimise
from verdant.llm.sampling import labelled_sample
from verdant.session import shared_dir


PREFIXES = (3, 4, 5, 7)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All runs of letters, lower-cased: the row of each, its number, and the distinct words by number."""
    parts = pc.split_pattern_regex(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")), r"[^\p{L}]+")
    words = pc.list_flatten(parts).dictionary_encode()
    return pc.list_parent_indices(parts).to_numpy(), words.indices.to_numpy(), words.dictionary


def _forms(words: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """What each word counts as, and how many distinct words of a text must do so.

    First the word itself; then its beginnings, with one star for one word and two stars for two.
    """
    yield 1, words
    for length in PREFIXES:
        for least in (1, 2):
            stars, nothing = pa.scalar("*" * least, words.type), pa.scalar("", words.type)
            yield least, pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, length), stars, nothing)


def _having(rows: np.ndarray, words: np.ndarray, feature: np.ndarray, width: int, least: int) -> np.ndarray:
    """``row * width + feature`` for each row with ``least`` distinct words of a feature; negative features are none."""
    known = np.flatnonzero(feature[words] >= 0)
    held = np.unique(rows[known].astype(np.int64) * len(feature) + words[known])
    keys, times = np.unique(held // max(len(feature), 1) * width + feature[held % max(len(feature), 1)], return_counts=True)
    return keys[times >= least]


def _present(column: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's features among ``vocabulary``: (row, feature number)."""
    rows, words, names = _words(column)
    width, found = max(len(vocabulary), 1), []
    for least, form in _forms(names):
        number = pc.index_in(form, value_set=vocabulary).fill_null(-1).to_numpy()
        found.append(_having(rows, words, number, width, least))
    found = np.concatenate(found)
    return found // width, found % width


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, the number of texts in the batch that have it and the sum of their grades."""
    for batch in batches:
        rows, words, names = _words(batch.column(0))
        grade = batch.column(1).to_numpy()
        for least, form in _forms(names):
            form = form.dictionary_encode()
            width = max(len(form.dictionary), 1)
            found = _having(rows, words, form.indices.to_numpy(), width, least)
            n = np.bincount(found % width, minlength=len(form.dictionary))
            total = np.bincount(found % width, grade[found // width], len(form.dictionary)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [form.dictionary.cast(pa.string()), pa.array(n), pa.array(total)], ["feature", "n", "total"]
            )


@dataclass(frozen=True)
class SeverityModel:
    """Features with their shared weights, and the rising thresholds between grades."""

    features: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, column: pa.Array) -> np.ndarray:
        """Expected severity of each text, 0 to the number of thresholds."""
        rows, numbers = _present(column, pa.array(self.features, pa.large_string()))
        total = np.bincount(rows, self.weights[numbers], len(column))
        return (1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -500, 500)))).sum(axis=1)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grade: np.ndarray, width: int, penalty: float = 0.1):
    """Fit shared weights and thresholds to 0/1 features given as (row, column) pairs; returns both arrays."""
    top = int(grade.max())
    share = np.array([(grade > k).mean() for k in range(top)])
    start = np.log((1 - share) / share)
    steps = np.log(np.maximum(np.diff(start), 0.1))

    def thresholds(at: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([at[:1], np.exp(at[1:])]))

    def cost(at: np.ndarray) -> tuple[float, np.ndarray]:
        weights, cuts = at[:width], thresholds(at[width:])
        total = np.bincount(rows, weights[columns], len(grade))
        edges = np.concatenate([[-40.0], cuts, [40.0]])
        upper = 1 / (1 + np.exp(np.clip(total - edges[grade + 1], -50, 50)))
        lower = 1 / (1 + np.exp(np.clip(total - edges[grade], -50, 50)))
        chance = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.bincount(columns, (by_upper - by_lower)[rows], width) + penalty * weights
        at_cut = np.bincount(grade, by_lower, top + 1)[1:] - np.bincount(grade, by_upper, top + 1)[:top]
        later = np.cumsum(at_cut[::-1])[::-1]
        steps_slope = np.concatenate([later[:1], later[1:] * np.exp(at[width + 1 :])])
        value = -np.log(chance).sum() + penalty * (weights @ weights) / 2
        return value / len(grade), np.concatenate([slope, steps_slope]) / len(grade)

    found = minimise(cost, np.concatenate([np.zeros(width), start[:1], steps]), steps=300, tolerance=1e-7)
    return found[:width], thresholds(found[width:])


def fit_severity(docs: DataFrame, grades: DataFrame, max_grades: int = 20_000, max_features: int = 1_000) -> SeverityModel:
    """Fit on the ``docs`` (``doc_id``, ``text``) that at most ``max_grades`` rows of ``grades`` name.

    ``grades`` has ``doc_id`` and ``grade`` 0, 1, 2, ...; null and negative grades are left
    out, and grades that no sampled row has are closed up. The sample is repeatable. The
    vocabulary is the ``max_features`` features of the sample whose presence goes with the
    grade most clearly. With one grade only, every text gets severity 0.
    """
    shared_dir(docs.sparkSession)
    sample = labelled_sample(docs, grades, "grade", max_grades).withColumnRenamed("label", "grade").checkpoint()
    rows, mean = sample.agg(F.count(F.lit(1)), F.avg("grade")).first()
    telling = (
        sample.mapInArrow(_counted, "feature string, n long, total long")
        .filter("feature not in ('', '*', '**')")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .filter("n >= 2")
        .withColumn("strength", F.expr(f"pow(total - n * {mean or 0.0}D, 2) / (n * (1.0001D - n / {rows or 1}D))"))
        .orderBy(F.desc("strength"), "feature")
        .limit(max_features)
    )
    features = [r.feature for r in telling.select("feature").collect()]
    vocabulary = pa.array(features, pa.large_string())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, number = _present(batch.column(0), vocabulary)
            order = np.argsort(at, kind="stable")
            ends = np.searchsorted(at[order], np.arange(len(batch) + 1)).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(ends), pa.array(number[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([held, batch.column(1)], ["held", "grade"])

    table = sample.mapInArrow(packed, "held array<int>, grade int").toArrow().combine_chunks()
    known, grade = np.unique(table.column("grade").to_numpy(), return_inverse=True)
    if len(known) < 2 or not features:
        return SeverityModel([], np.empty(0), np.empty(0))
    held = table.column("held").combine_chunks()
    at, number = pc.list_parent_indices(held).to_numpy(), pc.list_flatten(held).to_numpy()
    return SeverityModel(features, *fit_ordinal(at, number, grade, len(features)))


def expected_severity(text: Column | str, model: SeverityModel) -> Column:
    """Expected severity of each text, from 0; null, empty and wordless texts get the value of a text without evidence."""

    def severity(column: pa.Array) -> pa.Array:
        return pa.array(model.severity(column))

    return F.arrow_udf(severity, "double").asNondeterministic()(text)
