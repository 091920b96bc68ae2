"""Segmentations against a brute-force listing of all, and exact round trips. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from verdant.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def tiny():
    names = [f"<0x{i:02X}>" for i in range(256)] + ["▁", "a", "b", "ab", "▁a", "ba", "aba", "▁ab", "bb"]
    return pieces.Vocabulary.of([(p, -float(i)) for i, p in enumerate(names)])


def listed(vocabulary, text):
    """Every segmentation of a spelled text: (score, pieces)."""
    if not text:
        return [(0.0, [])]
    out = []
    for end in range(1, len(text) + 1):
        if text[:end] in vocabulary.ids:
            ids = [vocabulary.ids[text[:end]]]
        elif end == 1:
            ids = vocabulary.bytes_of(ord(text[0]))
        else:
            continue
        out += [(float(vocabulary.score[ids].sum()) + s, ids + p) for s, p in listed(vocabulary, text[end:])]
    return out


def test_n_best_equal_all_segmentations(tiny):
    rng = random.Random(4)
    for _ in range(60):
        words = ["".join(rng.choices("abc", k=rng.randrange(5))) for _ in range(rng.randrange(1, 4))]
        every = sorted((s for s, _ in listed(tiny, "".join("▁" + w for w in words))), reverse=True)
        found = pieces.best_segmentations(tiny, words, 4)
        assert [s for s, _ in found] == pytest.approx(every[:4])
        assert len({str(p) for _, p in found}) == len(found)
        row = pieces.encode_batch(tiny, pa.array([" ".join(words)]), 4)[0].as_py()
        assert [row["score"], *(a["score"] for a in row["alternatives"])] == pytest.approx(every[:4])


def test_runs_of_spaces_take_the_pieces_made_for_them(model):
    names = [f"<0x{i:02X}>" for i in range(256)] + ["▁", "▁▁", "a", "▁a", "▁▁▁▁", "b", "ab", "▁▁▁", "▁ab"]
    vocabulary = pieces.Vocabulary.of([(p, -float(i)) for i, p in enumerate(names)])
    texts = ["a    b", "    ab\n  a", "a  ", "   ", " a   b  a ", "", "a b"]
    for text, row in zip(texts, pieces.encode_batch(vocabulary, pa.array(texts), 4).to_pylist()):
        every = sorted((s for s, _ in listed(vocabulary, "▁" + text.replace(" ", "▁"))), reverse=True)[:4]
        assert [row["score"], *(a["score"] for a in row["alternatives"])] == pytest.approx(every), repr(text)
    real = pieces.load_vocabulary(model)
    found = pieces.encode_batch(real, pa.array(["x" + " " * 16 + "y", "if a:\n        return b"]), 1).to_pylist()
    assert [real.texts[i] for i in found[0]["pieces"]] == ["▁x", "▁" * 16, "y"]
    assert "▁" * 7 in [real.texts[i] for i in found[1]["pieces"]]


def test_texts_come_back_exactly(spark, model):
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "Größe ▁ mark", "表情 😀 \x00 end", "x" * 5000, "the cat " * 9000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.withColumn("found", pieces.encode("text", model)).withColumn("back", pieces.decode("found.pieces", model))
    for row in rows.collect():
        assert row.back == (row.text or "")
        scores = [row.found.score, *(a.score for a in row.found.alternatives)]
        assert scores == sorted(scores, reverse=True)


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(pieces.encode("text", model)).count() == 0
