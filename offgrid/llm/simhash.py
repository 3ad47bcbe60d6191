"""Near-duplicate documents by SimHash fingerprints and anchor points of a covering code.

A fingerprint has 64 bits in three parts. Two fingerprints that differ in at most five bits differ in
at most one bit of some part. Each part has anchors: a Hamming code on 15 of its bits beside the
remaining bits as they are, so every value lies within one bit of an anchor. A fingerprint's own
anchor in a part is the nearest; it is also sent to every anchor within two bits, the covering radius
plus the bits a part may differ in. Any linked pair therefore meets at an anchor, and only
fingerprints at one anchor are compared. Copies are one fingerprint there.

Three parts have half a million anchors, which get crowded in a very large corpus. Two parts, where a pair may
differ in two bits of one and a code of 31 bits is used, have 268 million; each fingerprint then goes to about
340 of them instead of 45. Both find the same pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from offgrid.llm.common import stored
from offgrid.llm.components import component_roots

# By number of parts: the lowest bit and width of each, and the bits of its Hamming code.
LAYOUTS = {3: (((0, 22), (22, 21), (43, 21)), 15), 2: (((0, 32), (32, 32)), 31)}
MOST_BITS = 5
# From so many documents on, comparing at crowded anchors costs more than sending to more anchors.
CROWDED = 40_000_000
# Comparisons made at once in a task: bounds its memory at a crowded anchor.
AT_ONCE = 4_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of ASCII-lower-cased words between white space, over shingles of ``shingle`` words.

    A bit is 1 if set in more than half of the shingles' XXH64 (seed 42). Fewer words make one
    shingle; none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-shingle] + 1]).tolist()
    hashes = np.fromiter([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(some.view("u1"), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int, id_type: pa.DataType):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t or b"", shingle) for t in texts], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(id_type), pa.array(prints)], ["doc_id", "print"])
    return fingerprints


def _flips(width: int, code_bits: int, within: int) -> list[np.ndarray]:
    """For each syndrome of the Hamming code, the bit flips that lead to anchors within ``within`` bits, the nearest first."""
    out: list[list[int]] = [[] for _ in range(code_bits + 1)]
    for n in range(within + 1):
        for bits in combinations(range(width), n):
            syndrome = 0
            for bit in bits:
                syndrome ^= bit + 1 if bit < code_bits else 0
            out[syndrome].append(sum(1 << bit for bit in bits))
    return [np.array(masks, "u8") for masks in out]


def _to_anchors(parts: int):
    """Send each fingerprint to its anchors in all ``parts``: anchor, print, home (whether it is the nearest)."""
    layout, code_bits = LAYOUTS[parts]
    within = 1 + MOST_BITS // parts
    columns = [np.array([sum(1 << i for i in range(code_bits) if (i + 1) >> k & 1)], "u8")
               for k in range(code_bits.bit_length())]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = {width: _flips(width, code_bits, within) for _, width in layout}
        for batch in batches:
            prints = batch.column(0).to_numpy().view("u8")
            for part, (low, width) in enumerate(layout):
                value = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
                syndrome = sum((np.bitwise_count(value & c) & 1).astype(int) << k for k, c in enumerate(columns))
                for s, masks in enumerate(flips[width]):
                    own = np.flatnonzero(syndrome == s)
                    if len(own):
                        anchors = (value[own, None] ^ masks) | np.uint64(part << 32)
                        home = np.zeros(anchors.shape, bool)
                        home[:, 0] = True
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchors.ravel().view("i8")), pa.array(np.repeat(prints[own], len(masks)).view("i8")),
                             pa.array(home.ravel())], ["anchor", "print", "home"])
    return send


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of linked pairs, each node that isn't its component's smallest, with that smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = root.copy()
        np.minimum.at(least, root[x], root[y])
        np.minimum.at(least, root[y], root[x])
        least = least[least]
        least = np.minimum(least, least[root])
        if (least == root).all():
            own = root != np.arange(len(nodes))
            return nodes[own], nodes[root[own]]
        root = least


def _at_anchor(most: int):
    """Compare each anchor's own fingerprints with all sent there; rows come sorted by anchor."""

    def links(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        size = np.diff(np.r_[first, len(anchor)])
        group = np.repeat(np.arange(len(first)), size)
        own = np.flatnonzero(home & (size[group] > 1))
        found = [(np.empty(0, "u8"),) * 2]
        todo = np.cumsum(size[group[own]])
        at = 0
        while at < len(own):
            until = max(at + 1, int(np.searchsorted(todo, (todo[at - 1] if at else 0) + AT_ONCE, "right")))
            some = own[at:until]
            n = size[group[some]]
            left = np.repeat(prints[some], n)
            right = prints[np.arange(len(left)) + np.repeat(first[group[some]] - np.cumsum(n) + n, n)]
            near = (np.bitwise_count(left ^ right) <= most) & (left != right)
            if near.any():
                found.append(_roots(left[near], right[near]))
            at = until
        a, b = _roots(*(np.concatenate(x) for x in zip(*found)))
        return pa.RecordBatch.from_arrays([pa.array(a.view("i8")), pa.array(b.view("i8"))], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(0).to_numpy(), batch.column(1).to_numpy().view("u8"),
                         batch.column(2).to_numpy(zero_copy_only=False)])
            size += len(batch)
            # an anchor's rows may run on in the next batch; join what is held only as it doubles
            if size >= 200_000 and held[-1][0][-1] != held[0][0][0]:
                rows = [np.concatenate(x) for x in zip(*held)]
                whole = int(np.searchsorted(rows[0], rows[0][-1]))
                yield links(*(x[:whole] for x in rows))
                held = [[x[whole:] for x in rows]]
                size = len(held[0][0])
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))
    return compare


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text", parts: int | None = None) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Fingerprints that differ in at most ``most_bits`` (up to 5) bits are linked; component_id is the
    smallest doc_id that links lead to, itself included. Null texts are empty, and texts without words
    all have fingerprint zero. Null ids count only where a component has no other. Repeated rows each
    get their row. An empty table gives no rows. ``parts`` (2 or 3, by default chosen by the number of documents)
    changes the work, not the result.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"anchors find pairs up to {MOST_BITS} bits apart")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType
    prints = stored(rows.mapInArrow(_fingerprints(shingle, to_arrow_type(kind)),
                                    f"doc_id {kind.simpleString()}, print long"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    parts = parts or (3 if prints.count() < CROWDED else 2)
    links = (distinct.select("print").mapInArrow(_to_anchors(parts), "anchor long, print long, home boolean")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_at_anchor(most_bits), "a long, b long"))
    roots = component_roots(links)
    known = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(known.join(least, "root").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id.

    Rows that repeat an id share its fate. Rows without an id stay only if no linked row has one.
    """
    found = near_duplicates(docs, shingle, most_bits, doc_id, text)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs[doc_id].eqNullSafe(kept["_kept"]), "left_semi")
