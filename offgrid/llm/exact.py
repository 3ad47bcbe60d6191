"""Exact deduplication by deterministic block naming.

Normalised texts are cut into fixed-size blocks. Equal blocks get one integer name by sorting their
contents; then adjacent names are paired and each distinct pair gets a name, until one name is left
per document. Names never collide, so two documents share the last name exactly if their texts are
equal. No digest decides anything.

Block contents cross the network once. Each task first names the blocks it reads itself, so a text
that makes up a third of the corpus is sent once per task, not once per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.llm.common import stored

BLOCK_BYTES = 8192
# Contents that a task remembers for naming its own blocks before it starts afresh.
REMEMBERED_BYTES = 32 << 20

# One row per block. ``cell`` is unique; ``alike`` is the cell of the first equal block in the task,
# which alone carries the contents. The first block of a document carries the document's digest.
_BLOCKS = "cell long, row long, doc_id {id_type}, place int, blocks int, alike long, block binary, sha string"


def _cut(block_bytes: int, id_type: pa.DataType):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = cell = TaskContext.get().partitionId() << 40
        seen: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            out = [[] for _ in range(8)]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                text = (text or b"").lower()
                n = max(1, -(-len(text) // block_bytes))
                for k in range(n):
                    block = text[k * block_bytes:(k + 1) * block_bytes]
                    alike = seen.get(block)
                    new = alike is None
                    if new:
                        if held > REMEMBERED_BYTES:
                            seen.clear()
                            held = 0
                        alike = seen[block] = cell
                        held += len(block) + 100
                    for column, value in zip(out, (cell, row, doc, k, n, alike, block if new else None,
                                                   None if k else hashlib.sha256(text).hexdigest())):
                        column.append(value)
                    cell += 1
                row += 1
            types = (pa.int64(), pa.int64(), id_type, pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                             ["cell", "row", "doc_id", "place", "blocks", "alike", "block", "sha"])
    return cut


def dedup_exact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z only; null counts as empty. Of equal texts
    the row with the largest doc_id stays (null ids sort first; of rows that repeat the id, one
    stays). text_sha256 is the digest of the normalised text, for reference only. An empty table
    gives no rows.
    """
    pairs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    id_type = pairs.schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    cells = stored(pairs.mapInArrow(_cut(block_bytes, to_arrow_type(id_type)),
                                    _BLOCKS.format(id_type=id_type.simpleString())), "blocks")
    names = cells.where(F.col("block").isNotNull()).select(
        "alike", F.min("cell").over(Window.partitionBy("block")).alias("name"))
    level = stored(cells.select("cell", "row", "place", "blocks", "alike").join(names, "alike").drop("alike"), "names")
    most = level.agg(F.max("blocks")).first()[0] or 0
    done = [level.where("blocks = 1").select("row", F.lit(0).alias("depth"), "name")]
    depth = 0
    while most > 1:
        depth, most = depth + 1, (most + 1) // 2
        half = F.expr("place div 2").cast("int").alias("place")
        left = F.col("place") % 2 == 0
        paired = (level.where("blocks > 1").groupBy("row", half)
                  .agg(F.min(F.when(left, F.col("cell"))).alias("cell"), F.min(F.when(left, F.col("name"))).alias("a"),
                       F.coalesce(F.min(F.when(~left, F.col("name"))), F.lit(-1)).alias("b"),
                       F.expr("(first(blocks) + 1) div 2").cast("int").alias("blocks")))
        paired = stored(paired, "pairs")
        names = paired.groupBy("a", "b").agg(F.min("cell").alias("name"))
        level = stored(paired.join(names, ["a", "b"]).select("cell", "row", "place", "blocks", "name"), "names")
        done.append(level.where("blocks = 1").select("row", F.lit(depth).alias("depth"), "name"))
    last = done[0]
    for more in done[1:]:
        last = last.union(more)
    heads = cells.where("place = 0").select("row", "doc_id", "sha").join(last, "row")
    groups = (heads.groupBy("depth", "name")
              .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    return heads.join(groups, ["depth", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("sha").alias("text_sha256"))
