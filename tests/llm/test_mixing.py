"""Source targets, permutations and whole mixes. All documents are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from verdant.llm import mixing


def test_targets_share_by_weight_and_stop_at_three_times_the_size():
    assert mixing.target_sizes([60, 60, 60]) == pytest.approx([30, 60, 90])
    capped = mixing.target_sizes([100, 100, 1, 0])
    assert capped[2:] == [3.0, 0.0] and sum(capped) == pytest.approx(201) and capped[1] == pytest.approx(2 * capped[0])
    assert mixing.target_sizes([]) == []


def test_permutation_hits_every_index_once():
    for size in (1, 2, 3, 17, 1000):
        for key in (0, 5):
            found = mixing.permute(np.arange(size), np.full(size, size), np.full(size, key))
            assert sorted(found.tolist()) == list(range(size))


def documents(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(i % 50)), "hot" if i % 3 else f"s{i % 4}", "x") for i in range(600)]
    rows += [(900, None, "hot", "x"), (901, "", None, "x"), (902, " one\ttwo\n", None, "x"), (903, "w " * 9000, "long", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_mix_meets_targets_and_repeats_exactly(spark):
    rows = mixing.words_taken(documents(spark), block_words=16, shards=8).collect()
    assert sorted(rows) == sorted(mixing.words_taken(documents(spark), block_words=16, shards=8).collect())
    assert len(rows) == 604 and all(r.taken <= 3 * r.size for r in rows)
    source = {r.doc_id: r.source for r in documents(spark).collect()}
    by_source = {}
    for r in rows:
        by_source.setdefault((source[r.doc_id], r.target), []).append(r.taken)
    assert len(by_source) == len(set(source.values()))
    for (_, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= max(40, 0.05 * target)


def test_pieces_are_parts_of_their_documents(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = mixing.mixed_documents(docs, block_words=16, shards=8)
    assert pieces.columns == docs.columns
    sizes = {r.doc_id: r.taken for r in mixing.words_taken(docs, block_words=16, shards=8).collect()}
    found = pieces.collect()
    assert found and all(r.text in texts[r.doc_id] for r in found)
    assert sum(len(r.text.split()) for r in found) == pytest.approx(sum(sizes.values()), rel=0.02)


def test_rows_without_an_id_of_their_own_are_all_mixed(spark):
    rows = [(None if i % 3 else 5, f"own{i} " * 40, "a") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    found = mixing.mixed_documents(docs, block_words=20, shards=4).collect()
    texts = {text: doc_id for doc_id, text, _ in rows}
    assert {r.text.split()[0] for r in found} == {text.split()[0] for text in texts}
    assert all(r.doc_id == texts[f"{r.text.split()[0]} " * 40] for r in found)
    assert sum(len(r.text.split()) for r in found) == 60 * 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.words_taken(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert mixing.words_taken(spark.createDataFrame([(1, None, None)], docs.schema)).first().taken == 0


def test_mix_does_not_depend_on_how_rows_are_dealt(spark):
    # Made-up documents, some with null or repeated ids, some repeated in full.
    rows = [(i if i % 7 else None, f"s{i % 3}", f"w{i} " * (i % 90)) for i in range(600)] + [(i % 5, "s0", "a b c " * i) for i in range(60)]
    rows += [(3, "s1", "same words " * 40)] * 9
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")

    def taken(table):
        return sorted(map(str, mixing.words_taken(table, block_words=16, shards=8).collect()))

    def mixed(table):
        return sorted(map(str, mixing.mixed_documents(table, block_words=16, shards=8).collect()))

    first, other = docs.coalesce(1), docs.repartition(7, "text")
    assert taken(first) == taken(other)
    assert mixed(first) == mixed(other)
