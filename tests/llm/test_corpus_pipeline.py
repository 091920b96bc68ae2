"""Removal of near copies where ids are null or repeated. All documents are made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_only_copies_go_whatever_their_ids(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcde"}
    rows = [(1, text["a"]), (2, text["a"]), (2, text["b"]), (None, text["b"]), (None, text["c"]), (None, text["c"]), (3, text["d"]), (3, text["e"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text[0], r.doc_id) for r in found) == [("a", 1), ("b", 2), ("c", None), ("d", 3), ("e", 3)]
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
