"""Mixing sources to target weights by systematic sampling.

Every source has a target size, and so each of its documents an expected number of copies. Along the source
these are summed up, one random offset is added, and a document is taken once for each whole number that the
sum passes in it. A document expected 2.3 times is so taken twice or three times, never more or less. Documents
of like size lie next to each other along the source, and of a few random offsets the one is used with which the
source comes nearest its target.

A source is never summed in one task: documents are placed inside blocks of like size, and a small table of
block counts says how many documents lie before each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offgrid.llm.common import free_names, stored

# Steps between two whole numbers: sums are exact integers, and a target is met to one part in 60 million.
STEPS = 1 << 26
# A size class spans a quarter of a doubling; each is dealt over so many blocks.
CLASSES_A_DOUBLING = 4
BLOCKS_A_CLASS = 256
OFFSETS = 16
SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.coalesce(F.length(F.regexp_replace(bare, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "x")),
                      F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """``sources`` (one row per source) with ``weight``: the given weights in turn, by code point, null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))


def share_out(sources: DataFrame, most: int = 3) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: the whole size shared by weight, each source's part capped.

    No source gets more than ``most`` times its size; what it cannot take goes to the others by weight. Sources
    are sorted by how soon they fill up; all before the first one with room to spare are full. One row per
    source, so this sorts in one task.
    """
    full = F.col("source_size") * most
    soon = Window.orderBy(full / F.col("weight"), "weight", "source_size")
    before, on = soon.rowsBetween(Window.unboundedPreceding, -1), soon.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0)))
             / F.sum("weight").over(on))
    # the level is right at the first source that it does not fill; from there on it only falls
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= full, F.col("level"))).over(everything))
            .withColumn("target", F.least(full.cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")))
            .drop("level"))


def mix(rows: DataFrame, weigh, most: int = 3, seed: int = 42, doc_id: str = "doc_id", source: str = "source",
        size: str = "size") -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``: how often the mixture takes each row.

    ``weigh`` gets a table of sources (``source``, ``source_size``) and adds their ``weight``, which must be
    above 0. A null source is a source of its own. Rows without size are taken like the smallest ones. Reruns
    agree; rows that are equal in id, source and size are interchangeable, and each is counted. Columns of
    these names that ``rows`` has already are replaced; an empty table gives no rows.
    """
    rows = rows.drop(*({"source_size", "target", "copies"} - {doc_id, source, size}))
    stratum, block, draw, place, before, step, offset = free_names(
        rows, "stratum", "block", "draw", "place", "before", "step", "offset")
    size_class = F.floor(F.log2(F.greatest(F.col(size), F.lit(1))) * CLASSES_A_DOUBLING).cast("long")
    dealt = rows.withColumns({stratum: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
                              draw: F.xxhash64(F.lit(seed), F.col(doc_id))})
    dealt = stored(dealt.withColumn(block, size_class * BLOCKS_A_CLASS + F.pmod(draw, F.lit(BLOCKS_A_CLASS))), "sized")
    blocks = stored(dealt.groupBy(stratum, F.col(source).alias("source"), block)
                    .agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("size")), "size-blocks")
    sources = blocks.groupBy(stratum, "source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    shares = share_out(weigh(sources), most).select(
        stratum, "source_size", "target", F.round(expected * STEPS).cast("long").alias(step))
    earlier = Window.partitionBy(stratum).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(stratum, block, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before)).join(shares, stratum)

    along = Window.partitionBy(stratum, block).orderBy(size, draw, doc_id)
    placed = dealt.withColumn(place, F.row_number().over(along)).join(starts, [stratum, block])

    def copies(start):
        end = start + (F.col(before) + F.col(place)) * F.col(step)
        return F.call_function("div", end, F.lit(STEPS)) - F.call_function("div", end - F.col(step), F.lit(STEPS))
    offsets = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col(stratum)), F.lit(STEPS)) for k in range(OFFSETS)]
    taken = placed.groupBy(stratum, "target").agg(*[F.sum(copies(o) * F.col(size)).alias(f"taken{k}")
                                                    for k, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{k}") - F.col("target")), o.alias(offset))
                                    for k, o in enumerate(offsets)]))
    chosen = stored(taken.select(stratum, nearest[offset].alias(offset)), "offsets")
    return (placed.join(chosen, stratum).withColumn("copies", copies(F.col(offset)).cast("int"))
            .select(*rows.columns, "source_size", "target", "copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mixture itself: each row as often as its ``copies`` say, without the columns of the plan."""
    columns = [c for c in mixed.columns if c not in ("source_size", "target", "copies")]
    copy, = free_names(mixed, "copy")
    taken = mixed.where("copies > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*columns)
