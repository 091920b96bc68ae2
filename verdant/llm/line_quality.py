"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is the shape of its own text and of its two
neighbours (shares of capitals, digits, marks and symbols, word length, repeated words and lines);
transition weights tie neighbouring labels together. The field is fitted on labelled
documents whose lines all carry the document's label. A document's score is the mean
forward-backward probability of "good" over its lines, weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.arrow_text import utf8
from verdant.llm.optimise import minimise
from verdant.llm.sampling import labelled_sample

# Byte classes counted in every line; bytes of other classes are lower-case and non-ASCII letters.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "quote": b"'\"()-",
    "shout": b"!?",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "space": b" \t\r\x0b\x0c",
}

# A number for each byte; a word's sum of them tells it from its neighbour. White space counts nothing.
BYTE_SIGNS = np.random.default_rng(1).integers(1, 1 << 60, 256, dtype=np.uint64)
BYTE_SIGNS[list(BYTE_CLASSES["space"] + b"\n")] = 0


def _echoes(data: np.ndarray) -> np.ndarray:
    """Start of every word that repeats the word right before it."""
    blank = BYTE_SIGNS[data] == 0
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(data) else np.empty(0, int)
    if not len(starts):
        return starts
    signs = np.add.reduceat(BYTE_SIGNS[data], starts)
    return starts[1:][signs[1:] == signs[:-1]]


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line: (lines x features, first line of each text and the end, bytes in each line).

    Texts are split at line feeds; an empty or null text is one empty line.
    """
    data, offsets = utf8(column)
    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(texts), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    first = np.searchsorted(text, np.arange(texts + 1))
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    ends[first[1:] - 1] = offsets[1:]
    size = ends - starts
    count = {}
    for name, members in BYTE_CLASSES.items():
        table = np.zeros(256, bool)
        table[list(members)] = True
        at = np.flatnonzero(table[data])
        count[name] = np.searchsorted(at, ends) - np.searchsorted(at, starts)
    echoes = _echoes(data)
    echo = (np.searchsorted(echoes, ends) - np.searchsorted(echoes, starts)) / (count["space"] + 1)
    full = np.maximum(size, 1)
    words = count["space"] + 1
    letters = np.maximum(size - sum(v for k, v in count.items() if k != "upper"), 1)
    own = [np.minimum(count[k] / words, 3.0) for k in ("digit", "stop", "quote", "shout", "bar", "symbol")]
    own += [count["upper"] / letters, np.minimum(size / words, 30) / 10, np.log1p(words) / 5, (size == 0) * 1.0, echo, np.sqrt(echo)]
    own += [np.sqrt(count[k] / full) for k in ("digit", "shout", "bar", "symbol")]
    own = np.stack(own, axis=1)
    # A line repeats when another line of the text has the same length and the same counts.
    key = np.stack([text, size, *count.values()], axis=1)
    _, back, times = np.unique(key, axis=0, return_inverse=True, return_counts=True)
    own = np.concatenate([own, ((times[back.ravel()] > 1) & (size > 0))[:, None] * 1.0], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    edges = np.ones((len(own), 3))
    edges[1:, 1], edges[:-1, 2] = ~same, ~same
    return np.concatenate([own, before, after, edges], axis=1), first, size


def forward_backward(good: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability messages over all texts at once, one line position after the other.

    ``good`` is each line's score for label 1 (label 0 scores 0), ``moves`` the 2 x 2
    transition scores. Returns forward and backward messages and each text's log-normaliser.
    """
    emit = np.stack([np.zeros_like(good), good], axis=1)
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, live = first[:-1][order], np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), "right")
    ahead, back = emit.copy(), np.zeros_like(emit)
    for t in range(1, len(live)):
        at = start[: live[t]] + t
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + moves[0], ahead[at - 1, 1:] + moves[1])
    for t in range(len(live) - 1, 0, -1):
        at = start[: live[t]] + t
        rest = emit[at] + back[at]
        back[at - 1] = np.logaddexp(rest[:, :1] + moves[:, 0], rest[:, 1:] + moves[:, 1])
    return ahead, back, np.logaddexp(*ahead[first[1:] - 1].T)


@dataclass(frozen=True)
class LineModel:
    """Fitted weights: one for each line feature, and the transition scores from label (row) to label (column)."""

    weights: np.ndarray
    moves: np.ndarray

    def lines(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's probability of being good, the first line of each text and the end, and line lengths in bytes."""
        features, first, size = line_features(column)
        ahead, back, total = forward_backward(features @ self.weights, first, self.moves)
        return np.exp(ahead[:, 1] + back[:, 1] - np.repeat(total, np.diff(first))), first, size

    def score(self, column: pa.Array) -> np.ndarray:
        """Each text's mean probability over its lines; a thousand texts at a time, to bound memory."""
        if len(column) > 1000:
            return np.concatenate([self.score(column.slice(at, 1000)) for at in range(0, len(column), 1000)])
        good, first, size = self.lines(column)
        if not len(column):
            return np.empty(0)
        return np.clip(np.add.reduceat(good * (size + 1), first[:-1]) / np.add.reduceat(size + 1, first[:-1]), 0, 1)


def fit_lines(features: np.ndarray, first: np.ndarray, label: np.ndarray, penalty: float = 0.02) -> LineModel:
    """Fit the field to texts whose lines all carry ``label`` (0 or 1), by penalised likelihood."""
    width, line_label = features.shape[1], np.repeat(label, np.diff(first))
    inner = np.ones(len(features), bool)
    inner[first[:-1]] = False
    kept = np.bincount(line_label[inner], minlength=2).astype(float)

    def cost(at: np.ndarray) -> tuple[float, np.ndarray]:
        weights, moves = at[:width], at[width:].reshape(2, 2)
        good = features @ weights
        ahead, back, total = forward_backward(good, first, moves)
        each = np.repeat(total, np.diff(first))
        value = total.sum() - good @ line_label - kept @ np.diag(moves) + penalty * (at @ at) / 2
        slope = features.T @ (np.exp(ahead[:, 1] + back[:, 1] - each) - line_label)
        now = np.flatnonzero(inner)
        emit = np.stack([np.zeros(len(now)), good[now]], axis=1) + back[now] - each[now, None]
        pair = np.exp(ahead[now - 1][:, :, None] + moves + emit[:, None, :]).sum(axis=0) - np.diag(kept)
        scale = len(label)
        return value / scale, (np.concatenate([slope, pair.ravel()]) + penalty * at) / scale

    found = minimise(cost, np.zeros(width + 4), steps=120)
    return LineModel(found[:width], found[width:].reshape(2, 2))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 6000, max_bytes: int = 200_000) -> LineModel:
    """Fit on the ``docs`` (``doc_id``, ``text``) that at most ``max_labels`` rows of ``labels`` name.

    ``labels`` has ``doc_id`` and ``label``, 0 or 1; other labels are left out, and so are
    texts of more than ``max_bytes``. The sample is repeatable. Without any row, or with one
    label only, the model follows the labels there are (0.5 without any).
    """
    sample = labelled_sample(docs, labels.filter("label in (0, 1)"), "label", max_labels)
    sample = sample.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    parts = sample.mapInArrow(_packed, "features binary, lines int, width int, label int").toArrow()
    if not len(parts):
        return LineModel(np.zeros(line_features(pa.array([""]))[0].shape[1]), np.zeros((2, 2)))
    width = parts.column("width")[0].as_py()
    features = np.concatenate([np.frombuffer(x.as_py(), np.float32).reshape(-1, width) for x in parts.column("features")])
    first = np.concatenate([[0], np.cumsum(parts.column("lines").to_numpy())])
    return fit_lines(features.astype(float), first, parts.column("label").to_numpy())


def _packed(batches):
    """Line features of each text as 32-bit floats."""
    for batch in batches:
        features, first, _ = line_features(batch.column(0))
        rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first, first[1:])]
        arrays = [pa.array(rows, pa.binary()), pa.array(np.diff(first).astype(np.int32))]
        arrays += [pa.array(np.full(len(batch), features.shape[1], np.int32)), batch.column(1)]
        yield pa.RecordBatch.from_arrays(arrays, ["features", "lines", "width", "label"])


def quality_score(text: Column | str, model: LineModel) -> Column:
    """Score of each text, 0 to 1, higher for better; null and empty texts score as one empty line."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column))

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def line_probabilities(text: Column | str, model: LineModel) -> Column:
    """For each text, the probability that each of its lines is good, in line order."""

    def lines(column: pa.Array) -> pa.Array:
        good, first, _ = model.lines(column)
        return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(good))

    return F.arrow_udf(lines, "array<double>").asNondeterministic()(text)
