"""Runnable corpus jobs: each takes the session and the folder of tables and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offgrid.llm import bpe, exact, fill_middle, line_templates, main_text as page_text, mixing, packing, passages
from offgrid.llm import quality, sharding, simhash, token_files
from offgrid.llm.tokens import read_tokenizer
from offgrid.session import scratch_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))


def stratified_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, each with the corpus's mixture of sources."""
    placed = sharding.interleave(_table(spark, tables, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the copy that stays and the size of its group of equal texts."""
    return exact.dedup_exact(_table(spark, tables, "documents"))


def recurring_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that earlier documents already have, and how many were dropped."""
    return line_templates.dedup_lines(_table(spark, tables, "documents"))


def token_files_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids as Arrow files and read each document back from them."""
    folder = scratch_path(spark, f"tokens-{uuid.uuid4().hex}")
    manifest = token_files.write_token_files(_table(spark, tables, "documents"), folder,
                                             read_tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_documents(manifest)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, similar ones next to each other."""
    return packing.pack(_table(spark, tables, "documents"), read_tokenizer("word_bpe_49k.json"), end_id=2,
                        length=4096, with_ids=False)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, tables, "documents"), shingle=4, most_bits=4)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality measures and whether the rules keep it."""
    found = quality.quality_report(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return found.drop("ka", "kb")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats passages of 50 bytes or more from earlier documents."""
    return passages.passage_report(_table(spark, tables, "documents"), length=50)


def main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, notices, forms and reader comments."""
    return page_text.main_text(_table(spark, tables, "pages"))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents by byte-level BPE and decode them again; digests of the ids and of the decoded bytes."""
    ranks = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    coded = bpe.encode_texts(_table(spark, tables, "documents").select("doc_id", "text"), ranks, decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """Rearrange half of the documents for learning to fill in the middle, and restore them; digests of both texts."""
    made = fill_middle.fill_in_middle(_table(spark, tables, "documents"), rate=50, suffix_first=80, seed=42)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restore("output", "form"), 256).alias("restored_sha256"))


def weighted_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mixture takes in which the sources weigh 5, 2 and 1 in turn."""
    docs = _table(spark, tables, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(docs, lambda sources: mixing.cycled_weights(sources, (5, 2, 1)), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
