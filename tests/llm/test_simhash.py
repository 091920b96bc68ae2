"""SimHash groups against a brute-force comparison of all fingerprints. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from verdant.llm import simhash


def brute_bits(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(bits):
    group = {i: i for i in bits}
    for a in sorted(bits):
        for b in sorted(bits):
            if bin(bits[a] ^ bits[b]).count("1") <= 4:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 3, 8])):  # near copies with a word or two changed
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [None, "", " \n\t", "One", "oNE", "É É é", "x y z", texts[0], texts[0].upper()]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: brute_bits(t) for i, t in enumerate(texts)}
    groups = brute_groups(bits)
    assert len(found) == len(texts) + 1 and found[None].component_id is None
    assert {i: found[i].fingerprint for i in bits} == {i: f"{b:016x}" for i, b in bits.items()}
    assert {i: found[i].component_id for i in bits} == groups


def test_every_pair_within_four_bits_meets_at_a_home():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**63, 4000, dtype=np.uint64) * 2 + rng.integers(0, 2, 4000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, 4000, dtype=np.uint64)
    met = np.zeros(4000, bool)
    for segment in range(3):
        met |= (simhash.anchors(b, segment) == simhash.anchors(a, segment)[:, :1]).any(axis=1)
    assert met.all()


def test_linked_fingerprints_meet_though_many_are_posted_only_at_home(spark):
    rng = np.random.default_rng(8)
    bits = rng.integers(-(2**63), 2**63, 600)
    near = bits.copy()
    for _ in range(4):
        near ^= np.left_shift(1, rng.integers(0, 64, 600))
    rows = [(int(b), n) for n, b in enumerate([*bits, *near])]
    posted, homes = [set() for _ in rows], [set() for _ in rows]
    for r in simhash._post(spark.createDataFrame(rows, "bits long, node long")).collect():
        posted[r.node].add(r.anchor)
        if r.home:
            homes[r.node].add(r.anchor)
    assert all(posted[n] & homes[n + 600] or posted[n + 600] & homes[n] for n in range(600))
    every = sum((simhash.anchors(bits.view(np.uint64), segment) >= 0).sum() for segment in range(3))
    assert sum(map(len, posted[:600])) < 0.6 * every


def test_busy_anchors_are_cut_into_cells_without_losing_links(spark, monkeypatch):
    docs = spark.range(400).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 200), i -> if(i = id % 40, 'new', 'w' || i))) text")
    whole = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    monkeypatch.setattr(simhash, "CELL_ROWS", 5)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == whole
    assert len(set(whole.values())) < 20


def test_empty_table_and_bad_limit(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_bits=5)
