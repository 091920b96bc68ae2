"""Whole jobs over small tables with odd rows and extra columns. All texts, labels and URLs are made up for the test."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from verdant.llm import queries

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
EXTRA = ["_row", "_score", "_severity", "_cuts", "_piece", "_texts", "_label", "_of", "label", "grade", "id", "row", "size", "found", "bits", "place", "held_out"]
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def _document(number: int) -> str:
    words = "river stone market window garden letter summer bridge teacher morning".split()
    return "\n".join(" ".join(words[(number * 7 + i * i + line) % 10] + str((number + i) % 13) for i in range(12)) for line in range(3))


@pytest.fixture(scope="module")
def rows():
    texts = [(i, _document(i)) for i in range(40)]
    texts += [(40, _document(3)), (41, _document(3)), (7, _document(50)), (7, _document(7)), (None, _document(51)), (None, None)]
    texts += [(42, None), (43, ""), (44, " \t\n"), (45, "x"), (46, "long " * 40_000), (47, "buy now !!! $$$\n" * 5)]
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist(), 0) for i, v in enumerate(rng.normal(size=(120, 8)).astype(np.float32))]
    vectors += [(200, None, 0), (300, [0.0] * 8, 0), (400, [1.0, None] + [0.0] * 6, 0), (500, [float("nan")] * 8, 0)]
    urls = ["http://a.com/en/1", "http://EXAMPLE.com/en/x?y", "https://www.example.com/en/z", "http://b.net/es/q", "http://b.net/fr/#q", "http://b.net/de/q", "none", None, ""]
    return {
        "documents": [(i, t, "en", (None, "web", "books")[n % 3], None if t is None else len(t)) for n, (i, t) in enumerate(texts)],
        "labels": [(i, i % 4 != 0, i % 9 == 0) for i in range(30)] + [(47, 0, 1), (None, 1, 0), (999, 1, None)],
        "pages": [(i % 7, u, None) for i, u in enumerate(urls)],
        "benchmark": [(1, "river1 stone2"), (2, None), (3, "absent")],
        "embeddings": vectors,
    }


@pytest.fixture(scope="module")
def folders(spark, rows, tmp_path_factory):
    """Two data folders: the rows with extra columns, and the same tables without rows."""
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, schema in TABLES.items():
        held = [tuple(int(x) if isinstance(x, bool) else x for x in r) for r in rows[name]]
        table = spark.createDataFrame(held, schema)
        more = [c for c in EXTRA if c not in table.columns]
        table = table.selectExpr("*", *[f"'extra' {c}" for c in more])
        table.write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def test_quality_holds_out_a_fifth_of_the_ids(spark, folders, rows):
    found = queries.document_quality(spark, folders[0]).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows["documents"])
    for r in found:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        assert r.doc_id is None or r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)


def test_the_mix_counts_every_word_and_keeps_its_limits(spark, folders, rows):
    found = queries.mixed_sources(spark, folders[0]).collect()
    sizes = [(r[0], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows["documents"]]
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter(sizes)
    assert all(0 <= r.taken <= 3 * r["size"] for r in found)
    assert sum({r.source_size: r.target for r in found}.values()) == pytest.approx(sum(n for _, n in sizes))


def test_groups_hold_the_copies(spark, folders, rows):
    found = queries.near_duplicate_documents(spark, folders[0]).collect()
    assert len(found) == len(rows["documents"])
    group = {r.doc_id: r.component_id for r in found}
    assert group[3] == group[40] == group[41] == 3
    assert group[42] == group[43] == group[44] and {r.fingerprint for r in found if r.doc_id in (42, 43, 44)} == {"0" * 16}


def test_urls_follow_the_longest_rule(spark, folders, rows):
    judged = queries.judged_urls(spark, folders[0]).collect()
    assert {r.verdict for r in judged} <= {"allow", "block"}
    found = Counter((r.page_id, r.host, r.path, r.rule, r.rule and r.verdict) for r in judged)
    wanted = Counter()
    for page, url, _ in rows["pages"]:
        at = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (at[1].lower(), at[2]) if at else ("", "")
        fits = [(len(rule), rule, verdict) for rule, verdict in queries.URL_RULES
                if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        wanted[(page, host, path, *(max(fits)[1:] if fits else (None, None)))] += 1
    assert found == wanted


def test_products_equal_comparing_all_vectors(spark, folders, rows):
    held = {i: np.array(v, np.float64) for i, v, _ in rows["embeddings"] if v and None not in v and np.isfinite(v).all()}
    whole = {i: np.floor(256 * v) for i, v in held.items()}
    wanted = {(q, n, i, s) for q in whole if q % 50 == 0
              for n, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda p: (-p[0], p[1]))[:5], 1)}
    assert {tuple(r) for r in queries.vector_top_products(spark, folders[0]).select("query_id", "rank", "vec_id", "score").collect()} == wanted
    near = queries.vector_neighbours(spark, folders[0]).collect()
    assert Counter(r.query_id for r in near) == {q: 20 for q in range(0, 120, 20)}
    assert all(r.score == pytest.approx(held[r.query_id] @ held[r.vec_id]) and r.query_id != r.vec_id for r in near)


@needs_tokenizers
def test_token_files_hold_the_library_ids(spark, folders, rows):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    wanted = Counter()
    for doc_id, text, *_ in rows["documents"]:
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        wanted[doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    found = queries.token_files(spark, folders[0]).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == wanted
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)


@needs_tokenizers
def test_pieces_come_for_every_document(spark, folders, rows):
    found = queries.document_pieces(spark, folders[0]).select("doc_id").collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows["documents"])


def test_each_item_finds_documents_with_its_terms(spark, folders):
    found = queries.ranked_documents(spark, folders[0]).collect()
    assert {r.item_id for r in found} == {1} and all(r.score > 0 for r in found)


def test_stages_keep_columns_and_rows_as_they_were(spark, folders):
    docs = spark.read.parquet(f"{folders[0]}/documents.parquet")
    given = Counter(tuple(r) for r in docs.collect())
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folders[0])
        assert kept.columns == docs.columns
        assert not Counter(tuple(r) for r in kept.collect()) - given
    mixed = corpus_pipeline.mix_sources(spark, docs, folders[0])
    assert mixed.columns == docs.columns
    texts = [r[1] for r in given if r[1]]
    for r in mixed.collect():
        assert r.n_chars == len(r.text) and r._cuts == "extra" and any(r.text in t for t in texts)


@needs_tokenizers
def test_the_pipeline_runs_on_odd_and_empty_tables(spark, folders):
    assert corpus_pipeline.run(spark, folders[0]).count() > 0
    assert corpus_pipeline.run(spark, folders[1]).count() == 0


@pytest.mark.parametrize("job", [
    queries.near_duplicate_documents, queries.mixed_sources, queries.document_quality, queries.vector_neighbours,
    queries.vector_top_products, queries.judged_urls, queries.ranked_documents,
    pytest.param(queries.token_files, marks=needs_tokenizers), pytest.param(queries.document_pieces, marks=needs_tokenizers),
])
def test_empty_tables_give_no_rows(spark, folders, job):
    assert job(spark, folders[1]).count() == 0
