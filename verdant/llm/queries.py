"""Training-data jobs over whole tables: each is a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import inner_products, lexical, line_quality, mixing, permutation_index, pieces, simhash, url_filter
from verdant.llm import token_files as tokens
from verdant.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, fingerprints at most 4 bits apart."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weights 1, 2, 3 repeating, in blocks of 128 words."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"), block_words=128)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its lines, learned from ``labels``.

    A fifth of all ids, by checksum, is held out: their labels are never learned from, so
    comparing them with ``predicted`` measures the model.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    learned = labels.filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = line_quality.fit_quality(docs, learned)
    scored = docs.select("doc_id", held_out.alias("held_out"), line_quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in vocabulary pieces with its three best segmentations, and whether decoding gives the text back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", pieces.encode("text", model, n_best=3, check=True).alias("found")).select("doc_id", "found.*")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every 20th embedding."""
    table = read_table(spark, data_dir, "embeddings")
    return permutation_index.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), most=20)


def vector_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th embedding, components scaled by 256 and rounded down."""
    table = read_table(spark, data_dir, "embeddings")
    return inner_products.top_products(table, table.filter("vec_id % 50 = 0"), most=5, scale=256)


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to wavelet-matrix files and list from them where each document lies, with its checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = read_table(spark, data_dir, "documents")
    folder = tokens.token_folder(docs)
    tokens.write_tokens(docs, tokenizer, end_id=2, folder=folder)
    return tokens.token_summary(spark.read.schema(tokens.FILE_SCHEMA).parquet(folder))


URL_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``, and by its path template where none fits."""
    return url_filter.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their terms."""
    return lexical.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
