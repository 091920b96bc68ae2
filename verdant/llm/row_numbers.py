"""Numbers that stay with the rows of a table, for tables whose ids may be null or repeated."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import shared_dir


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores before it for as long as ``table`` has a column of that name."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(table: DataFrame, row_col: str) -> DataFrame:
    """``table`` with ``row_col``, a different number for each row.

    The rows are written with their numbers to a new folder below the session's shared one:
    a number that is computed again at every read could fall to another row.
    """
    folder = f"{shared_dir(table.sparkSession)}/numbered-{uuid.uuid4().hex}"
    table.withColumn(row_col, F.monotonically_increasing_id()).write.parquet(folder)
    return table.sparkSession.read.parquet(folder)
