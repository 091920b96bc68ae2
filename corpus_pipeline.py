"""Prepare a corpus for language-model training: clean, deduplicate, mix and tokenise.

``STAGES`` lists (name, function) in order. Each function takes the session, the documents
its predecessor kept and the folder of the input tables, and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes every stage as Parquet and reads it
again for the next, so a lost executor never costs more than the current stage.

Every row is a document of its own, also where its ``doc_id`` is null or repeated. Null texts
count as empty. Columns beyond those of ``documents`` are carried along, whatever their names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import line_quality, mixing, pieces, simhash, toxicity
from verdant.llm.row_numbers import numbered, unused_name
from verdant.session import shared_dir
from verdant.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines score below 0.3, learned from the quality labels."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = line_quality.fit_quality(docs, labels)
    return docs.filter(line_quality.quality_score("text", model) >= 0.3)


def keep_harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with an expected severity of 0.5 or more; the labels know two grades, harmless and toxic."""
    grades = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    model = toxicity.fit_severity(docs, grades)
    return docs.filter(toxicity.expected_severity("text", model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id; one without an id only if none has one."""
    row = unused_name(docs, "_row")
    keyed = numbered(docs, row)
    groups = simhash.near_duplicates(keyed, shingle_words=4, max_bits=4, id_col=row)
    ranked = groups.join(keyed.select(row, "doc_id"), row).select("component_id", F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("rank"))
    kept = ranked.groupBy("component_id").agg(F.min("rank").alias("first")).select(f"first.{row}")
    return keyed.join(kept, row, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix sources to their target weights; a row is the part of a document that one slot of the mix takes."""
    return mixing.mixed_documents(docs, block_words=128)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text into vocabulary pieces, with the next best segmentations."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = docs.select("doc_id", "lang", "source", pieces.encode("text", model).alias("_encoded"))
    return encoded.select("doc_id", "lang", "source", "_encoded.*")


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_harmless),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results lie in a new folder below the session's shared one."""
    folder = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
