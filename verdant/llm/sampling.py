"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chosen_labels(labels: DataFrame, label: str, max_labels: int) -> DataFrame:
    """The rows of ``labels`` with the ``max_labels`` smallest hashes of ``doc_id``: ``doc_id`` and ``label`` (int).

    Null and negative labels are left out. Choosing again from the result gives the same rows.
    """
    known = labels.filter(F.col(label) >= 0).select("doc_id", F.col(label).cast("int").alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labels)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_labels: int) -> DataFrame:
    """``text`` and ``label`` (int) of the documents that ``max_labels`` rows of ``labels`` name.

    The rows are those of ``chosen_labels``. Only their ids travel: the bound on the sample
    bounds what is broadcast, and texts are read where they lie.
    """
    chosen = chosen_labels(labels, label, max_labels).toDF("_of", "_label")
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_of"]).select(
        docs["text"].alias("text"), chosen["_label"].alias("label")
    )
