"""From raw documents to packed training sequences, one operator per stage.

Each stage reads what the one before wrote and works on all of it. ``run`` applies them in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from offgrid.llm.common import stored
from offgrid.llm.line_templates import dedup_lines
from offgrid.llm.packing import pack
from offgrid.llm.passages import drop_repeated_passages
from offgrid.llm.quality import drop_low_quality
from offgrid.llm.simhash import drop_near_duplicates
from offgrid.llm.tokens import read_tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; their cut-offs come from the table ``labels``."""
    return drop_low_quality(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that earlier documents already have."""
    return dedup_lines(docs).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, most_bits=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages of 50 bytes or more that earlier documents already have."""
    return drop_repeated_passages(docs, length=50)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    return pack(docs, read_tokenizer("word_bpe_49k.json"), end_id=2, length=4096)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
