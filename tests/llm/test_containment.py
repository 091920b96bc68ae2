"""Fingerprints against sets of all shingles. All texts are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from verdant.llm import containment


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made(n, seed):
    return " ".join(f"w{w}" for w in random.Random(seed).choices(range(5000), k=n))


def test_containment_comes_near_the_true_share(spark):
    pairs = []
    for seed in range(60):
        long, own = made(20_000, seed), made(400 + 40 * seed, seed + 100)
        words = own.split()
        pairs += [(long, " ".join(long.split()[500:2500] + words[:500])), (own, " ".join(words[: len(words) * 2 // 3]) + " " + made(200, seed + 300)), (long, own)]
    table = spark.createDataFrame([(*p, "clash") for p in pairs], "a string, b string, text string")
    rows = table.select("a", "b", containment.fingerprint("a").alias("x"), containment.fingerprint("b").alias("y"))
    errors = []
    for r in rows.select("a", "b", containment.containment("x", "y").alias("near")).collect():
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / min(len(a), len(b)))
    assert max(map(abs, errors)) < 0.3
    assert sum(map(abs, errors)) / len(errors) < 0.05
    assert abs(sum(errors)) / len(errors) < 0.02


def test_prints_of_parts_merge_into_that_of_the_whole(spark):
    texts = [(made(n, n), made(m, m + 1)) for n in (3, 20, 60, 3000) for m in (2, 30, 900)]
    table = spark.createDataFrame(texts, "a string, b string")
    prints = table.select(*[containment.fingerprint(c).alias(c) for c in "ab"]).withColumn("both", containment.merged("a", "b")).collect()
    for (a, b), r in zip(texts, prints):
        hashes = sorted({f"{h:016x}" for part in containment.shingle_hashes(pa.array([a, b])) for h in part.tolist()})
        limit = f"{2**60:016x}"
        assert r.both.split() == [h for i, h in enumerate(hashes) if i < 32 or h < limit]


def plain_print(text):
    """The fingerprint of a text's bytes, shingle by shingle."""
    words, factors = text.split(), containment._ODD.tolist()
    found = set()
    for i in range(max(1, len(words) - 4) if words else 0):
        x = sum(xxhash.xxh64_intdigest(w) * f for w, f in zip(words[i : i + 5], factors)) % 2**64
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ x >> shift) * factor % 2**64
        found.add(x ^ x >> 31)
    return " ".join(f"{h:016x}" for i, h in enumerate(sorted(found)) if i < 32 or h < 2**60)


def test_prints_equal_their_definition_also_for_damaged_texts(spark):
    texts = [made(n, n).encode() for n in (1, 4, 5, 6, 40, 2000)]
    texts += [b"", b" \n", b"a b c d e " * 500, "Ünï çödé \0 x y z".encode(), texts[4]]
    texts += [b"\xff\xfe one two three \xc3 four five six"]  # corrupted for the test: not valid UTF-8
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text binary").withColumn("text", F.expr("cast(text as string)"))
    found = table.select("i", containment.fingerprint("text").alias("x")).orderBy("i").collect()
    assert [r.x for r in found] == [plain_print(t) for t in texts]


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "one two", "one  two\v", "b " * 30_000, "b " * 9, "b b b b b", "Ünï çödé \x00 x y z"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("x", containment.fingerprint("text"))
    x = [r.x for r in table.orderBy("i").collect()]
    assert x[0] == x[1] == x[2] == "" and x[3] != x[4] == x[5] and x[6] == x[7] == x[8] and len(x[9].split()) == 2
    near = table.select(containment.containment("x", F.lit(x[4])).alias("near"), "i").orderBy("i").collect()
    assert [r.near for r in near] == [0, 0, 0, 0, 1, 1, 0, 0, 0, 0]
    assert table.select(containment.containment(F.lit(""), F.lit(""))).first()[0] == 1
    assert table.limit(0).select(containment.fingerprint("text")).count() == 0
