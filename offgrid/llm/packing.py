"""Packing documents into fixed-length training sequences along a space-filling curve.

A document's token ids are hashed into a count vector, the vector is projected to three dimensions,
and its place on a Hilbert curve through that space becomes the sort key. Neighbours on the curve use
similar words, so a sequence holds related documents. Documents follow each other without gaps and
are cut at sequence ends: only the very last sequence has padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from offgrid.llm.common import stored
from offgrid.llm.tokens import PieceEncoder, checksum

HASHED = 4096
DIMS, BITS = 3, 16


def hilbert_key(points: np.ndarray) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points`` (integers below 2**BITS, one column per dimension)."""
    x = points.astype(np.int64).T.copy()
    bit = 1 << (BITS - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            on = (x[i] & bit) != 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (BITS - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> b) & 1)
    return key


def curve_keys(documents: list[np.ndarray], seed: int = 10) -> np.ndarray:
    """Hilbert keys of documents given as arrays of token ids."""
    planes = np.random.default_rng(seed).standard_normal((HASHED, DIMS)).astype("f4")
    places = np.zeros((len(documents), DIMS))
    for k, ids in enumerate(documents):
        counts = np.bincount((ids.astype("u4") * np.uint32(2654435761)) >> np.uint32(20), minlength=HASHED).astype("f4")
        places[k] = counts @ planes / max(1.0, float(np.sqrt(counts @ counts)))
    unit = 1 / (1 + np.exp(-1.7 * places))
    return hilbert_key(np.minimum(unit * (1 << BITS), (1 << BITS) - 1).astype(np.int64))


def _encode(definition: str, end_id: int, id_type: pa.DataType):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.load(definition)
        for batch in batches:
            ids = encoder.encode(batch.column(1).to_pylist(), end_id)
            arrays = [np.frombuffer(i, encoder.kind) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(id_type), pa.array(curve_keys(arrays)), pa.array([checksum(a) for a in arrays], pa.int64()),
                 pa.array([len(a) for a in arrays], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "key", "sum", "tokens", "ids"])
    return encode


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, at = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = at + np.cumsum(batch.column("tokens").to_numpy())
        starts = np.concatenate([[at], ends[:-1]])
        at = int(ends[-1]) if len(ends) else at
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("tokens"), batch.column("ids"), pa.array(np.full(len(batch), part)),
             pa.array(starts, pa.int64())], ["doc_id", "tokens", "ids", "part", "at"])


def _pieces(length: int, with_ids: bool, id_type: pa.DataType):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cut = [], []
            for doc, total, data, at in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tokens", "ids", "at"))):
                ids, start = np.frombuffer(data, f"<u{len(data) // total}"), 0
                while start < total:
                    sequence, offset = divmod(at + start, length)
                    n = min(length - offset, total - start)
                    piece = ids[start:start + n]
                    rows.append((doc, start, n, checksum(piece), total, sequence, offset))
                    if with_ids:
                        cut.append(piece.astype("i4"))
                    start += n
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, [id_type] + [pa.int64()] * 6)]
            if with_ids:
                columns.append(pa.array(cut, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)
    return pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, with_ids: bool = True,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece of a document.

    Returns doc_id, start (the document's tokens before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset (place in the sequence,
    gapless from 0) and, unless ``with_ids`` is false, ids. Every document ends with ``end_id``; a null
    or empty text is that token alone. Repeated rows are packed one by one. An empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType
    arrow, sql = to_arrow_type(kind), kind.simpleString()
    # ties on the curve, such as copies, are told apart so that a large group spreads over partitions
    order = ["key", "doc_id", "sum"]
    # stored, because a range sort reads its input twice
    coded = stored(rows.mapInArrow(_encode(tokenizer, end_id, arrow),
                                   f"doc_id {sql}, key long, sum long, tokens long, ids binary"), "coded")
    sorted_ids = (coded.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(_place, f"doc_id {sql}, tokens long, ids binary, part long, at long"))
    placed = stored(sorted_ids, "packing")
    parts = placed.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    # one row per partition of the sort: small whatever the corpus holds
    placed = placed.join(F.broadcast(parts), "part").select(
        "doc_id", "tokens", "ids", (F.col("at") + F.col("before")).alias("at"))
    schema = (f"doc_id {sql}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    return placed.mapInArrow(_pieces(length, with_ids, arrow), schema)
