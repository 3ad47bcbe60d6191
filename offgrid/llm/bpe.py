"""Byte-level BPE encoding and decoding from a table of ranked byte strings.

A word's bytes are folded: of all neighbouring pieces whose union has a rank, the pair with the lowest
rank is joined, until none is left. Each distinct word is folded once per worker, many side by side.
Decoding concatenates the pieces that the ids name.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offgrid.llm.tokens import TEXTS_AT_ONCE, PieceMemory

# How the rank tables' vocabularies split text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes of the longest words that fold side by side.
SIDE_BY_SIDE = 48
# Ids decoded at one go.
IDS_AT_ONCE = 1 << 18
NO_RANK = (1 << 31) - 1
_loaded: dict[bytes, RankedMerges] = {}


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """The rank file ``name`` in ``folder`` (default: the environment's TOKENIZER_DIR), to send along with tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class RankedMerges(PieceMemory):
    """Encoder and decoder for one rank table, given as lines of base64 bytes and rank."""

    def __init__(self, table: bytes, split: str = SPLIT):
        super().__init__()
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, table.splitlines())}
        self._words = regex.compile(split).findall
        get = self.ranks.get
        self._single = np.array([get(bytes([b]), -1) for b in range(256)], "i4")
        # every pair of ranked pieces whose union has a rank, sorted for lookups
        pairs = [(get(piece[:k]), get(piece[k:]), rank) for piece, rank in self.ranks.items() for k in range(1, len(piece))]
        left, right, rank = np.array([p for p in pairs if None not in p], "i8").reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self._pairs, self._unions = (left << 32 | right)[order], rank[order].astype("i4")
        # the bytes of every id, end to end
        pieces = dict(zip(self.ranks.values(), self.ranks))
        self._sizes = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(max(pieces) + 1)), "u1")

    @classmethod
    def load(cls, table: bytes) -> RankedMerges:
        """The worker's encoder for this table, built on first use."""
        if table not in _loaded:
            _loaded[table] = cls(table)
        return _loaded[table]

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or NO_RANK."""
        pair = left.astype("i8") << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._unions[at], NO_RANK)

    def fold_equal(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of one length. All words fold side by side, one merge each a step, so they stay equally wide."""
        out: list[bytes] = [b""] * len(words)
        ids = self._single[np.frombuffer(b"".join(words), "u1").reshape(len(words), -1)]
        ranks, word = self._union(ids[:, :-1], ids[:, 1:]), np.arange(len(words))
        while len(word):
            width = ids.shape[1]
            at = ranks.argmin(1) if width > 1 else np.zeros(len(word), "i8")
            lowest = ranks[np.arange(len(word)), at] if width > 1 else np.full(len(word), NO_RANK)
            ended = lowest == NO_RANK
            data = ids[ended].astype(self.kind).tobytes()
            for k, w in enumerate(word[ended].tolist()):
                out[w] = data[4 * width * k:4 * width * (k + 1)]
            ids, ranks, word, at, lowest = (c[~ended] for c in (ids, ranks, word, at, lowest))
            if not len(word):
                break
            row = np.arange(len(word))
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(word), width - 1)
            ids[row, at] = lowest
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(word), width - 2)
            before, after = row[at > 0], row[at < width - 2]
            ranks[before, at[before] - 1] = self._union(ids[before, at[before] - 1], lowest[before])
            ranks[after, at[after]] = self._union(lowest[after], ids[after, at[after] + 1])
        return out

    def fold_long(self, word: bytes) -> bytes:
        """Ids of one word of any length, with the pairs in a heap."""
        ids: list[int | None] = self._single[np.frombuffer(word, "u1")].tolist()
        size = len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self._union(np.array(ids[:-1], "i4"), np.array(ids[1:], "i4")).tolist() + [NO_RANK]
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank != NO_RANK]
        heapify(heap)
        pieces = [word[k:k + 1] for k in range(size)]
        while heap:
            rank, at = heappop(heap)
            if ranks[at] != rank:
                continue
            gone = after[at]
            ids[at], ids[gone], ranks[gone] = rank, None, NO_RANK
            pieces[at] += pieces[gone]
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    ranks[left] = self.ranks.get(pieces[left] + pieces[right], NO_RANK) if right < size else NO_RANK
                    if ranks[left] != NO_RANK:
                        heappush(heap, (ranks[left], left))
        return np.array([i for i in ids if i is not None], self.kind).tobytes()

    def encode_pieces(self, pieces: list[str]) -> Iterable[bytes]:
        cut = [[p] if p[p.startswith(" "):].isalpha() else self._words(p) for p in pieces]
        ids: dict[str, bytes] = {}
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for word in {word for words in cut for word in words}:
            data = word.encode()
            if data in self.ranks:
                ids[word] = np.array([self.ranks[data]], self.kind).tobytes()
            elif len(data) > SIDE_BY_SIDE:
                ids[word] = self.fold_long(data)
            else:
                by_size.setdefault(len(data), []).append((word, data))
        for same in by_size.values():
            words, data = zip(*same)
            ids.update(zip(words, self.fold_equal(data)))
        return [b"".join(map(ids.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        out = []
        for some in (ids[at:at + IDS_AT_ONCE] for at in range(0, len(ids), IDS_AT_ONCE)):
            sizes = self._sizes[some]
            ends = np.cumsum(sizes)
            out.append(self._bytes[np.repeat(self._starts[some] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out)


def encode_texts(docs: DataFrame, table: bytes, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of its whole texts as column ``ids`` (array of int); null texts have none.

    ``decoded`` names one more column for the bytes that the ids decode to, which saves a second pass.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = RankedMerges.load(table)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            found = [np.frombuffer(i, "i4") for i in merges.encode(batch.column(text).to_pylist())]
            columns = [*batch.columns, pa.array(found, pa.list_(pa.int32()))]
            if decoded:
                columns.append(pa.array(map(merges.decode, found), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    if decoded:
        schema = schema.add(decoded, T.BinaryType())
    return docs.mapInArrow(run, schema)


def decode(ids: Column | str, table: bytes) -> Column:
    """Column of the bytes that arrays of token ids stand for; cut ids may end inside a character."""
    @F.pandas_udf(T.BinaryType())
    def run(arrays: pd.Series) -> pd.Series:
        merges = RankedMerges.load(table)
        return pd.Series([None if a is None else merges.decode(a) for a in arrays], dtype=object)
    return run(ids)
