"""Helpers shared by the corpus operators: stored intermediates, row keys and free column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offgrid.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    This cuts lineage: later stages read files that every executor sees, so a lost executor costs
    no recomputation, and row ids made before the write stay fixed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_keys(doc_id: str = "doc_id", text: str = "text") -> tuple[Column, Column]:
    """Two longs that name a document: one from its id, one from its text; never null.

    Rows that repeat both id and text count as one document and share every decision; rows that
    repeat only the id stay apart.
    """
    return F.xxhash64(F.lit(1), F.col(doc_id)), F.xxhash64(F.lit(2), F.col(text))


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        out.append(name)
    return out
