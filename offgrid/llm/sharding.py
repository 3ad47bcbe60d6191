"""Sharding by proportional stratified interleaving.

Every source's rows are shuffled with a seed and ranked; a row's fractional rank says how far into
its source it lies. Sorted by fractional rank, any stretch of the corpus holds every source in its
overall proportion, so equal cuts give shards that all match the mixture.

A source or the whole corpus is never ranked in one task: rows are ranked inside blocks of the
shuffled order, and a small table of block counts gives each block its starting rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.llm.common import stored

BLOCK_BITS = 12


def _starts(rows: DataFrame, keys: list[str], block: str) -> DataFrame:
    """Per block: the rows before it in its group (``before``) and in the whole group (``total``)."""
    counts = rows.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    earlier = group.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*keys, block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(group).alias("total"))


def interleave(docs: DataFrame, shards: int = 16, seed: int = 20, doc_id: str = "doc_id", text: str = "text",
               source: str = "source") -> DataFrame:
    """Place every row in one of ``shards`` shards whose row counts differ by at most one.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; 1 for a null text), text_crc32 (unsigned,
    of an empty text where null), shard and slot (0-based place in the shard, gapless). Null sources
    form a stratum of their own. Repeated rows are placed one by one; rows equal in id, source and
    text are interchangeable. An empty table gives no rows.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("draw"))
    rows = rows.withColumn("block", F.shiftright("draw", 64 - BLOCK_BITS))
    order = ["draw", "doc_id", "text_crc32", "size"]
    place = F.row_number().over(Window.partitionBy("stratum", "block").orderBy(*order)) - 1
    ranked = rows.withColumn("place", place).join(_starts(rows, ["stratum"], "block"), ["stratum", "block"])
    share = (2 * (F.col("before") + F.col("place")) + 1) / (2 * F.col("total"))
    ranked = stored(ranked.select("doc_id", "size", "text_crc32", "draw", "stratum", share.alias("share"),
                                  F.floor(share * 2 ** BLOCK_BITS).alias("stretch")), "interleave")
    order = ["share", "draw", "stratum", "doc_id", "text_crc32", "size"]
    place = F.row_number().over(Window.partitionBy("stretch").orderBy(*order)) - 1
    placed = ranked.withColumn("place", place).join(_starts(ranked, [], "stretch"), "stretch")
    at = F.col("before") + F.col("place")
    shard = F.expr(f"(before + place) * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", at - first)
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"))
