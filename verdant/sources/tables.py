"""Readers for the stored tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for streaming reads, which take a pattern or a folder but no single file."""
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Only the columns and rows that later steps use are read: the scan is lazy, so
    Catalyst prunes columns and pushes filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(data_dir, name))
