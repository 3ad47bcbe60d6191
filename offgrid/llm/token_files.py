"""Token ids on disk as Arrow files of equal-length sequences.

Each file holds record batches with two fixed-size-list columns, ``ids`` and ``mask`` (true for a
token, false for padding). Token i of a file lies in sequence ``i // length``, so a mapped file gives any stretch
of tokens without decoding or copying what lies before it. A second small Arrow file beside it lists
the file's documents with their first token and count. Files follow each other in document order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from offgrid.llm.common import stored
from offgrid.llm.tokens import PieceEncoder, checksum

SEQUENCES_PER_BATCH = 256


class TokenWriter:
    """Cuts a stream of token bytes into equal-length sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, kind: str):
        self.kind, self._width = kind, np.dtype(kind).itemsize
        self.length, self.tokens, self._held, self._size = length, 0, [], 0
        self._full = self._width * length * SEQUENCES_PER_BATCH
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                  ("mask", pa.list_(pa.bool_(), length))])
        self._file = pa.ipc.new_file(sink, self._schema)

    def add(self, ids: bytes) -> None:
        self._held.append(ids)
        self._size += len(ids)
        self.tokens += len(ids) // self._width
        if self._size >= self._full:
            data = b"".join(self._held)
            whole = len(data) // self._full * self._full
            for at in range(0, whole, self._full):
                self._write(np.frombuffer(data, self.kind, self._full // self._width, at))
            self._held, self._size = [data[whole:]], len(data) - whole

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
        padded[:len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        self._file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (padded, mask)], schema=self._schema))

    def close(self) -> None:
        if self._size:
            self._write(np.frombuffer(b"".join(self._held), self.kind))
        self._file.close()


class TokenFile:
    """Random access to the tokens of one file; a batch's ids are views of the file, not copies."""

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self._per_batch = self._file.schema.field("ids").type.list_size * SEQUENCES_PER_BATCH
        self._at, self._ids = -1, None

    def slice(self, start: int, count: int) -> np.ndarray:
        """Tokens ``start`` to ``start + count`` of the file."""
        parts = []
        while count:
            k, at = divmod(start, self._per_batch)
            if k != self._at:
                self._at, self._ids = k, self._file.get_batch(k).column("ids").values.to_numpy()
            parts.append(self._ids[at:at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _open(path: str):
    store, at = fs.FileSystem.from_uri(path)
    return pa.memory_map(at) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(at)


def _writer(folder: str, definition: str, end_id: int, length: int, id_type: pa.DataType):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        # a name of its own for each attempt: the manifest lists only files of attempts that succeeded
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
        store, at = fs.FileSystem.from_uri(name)
        store.create_dir(at.rpartition("/")[0], recursive=True)
        encoder = PieceEncoder.load(definition)
        index = pa.schema([("doc_id", id_type), ("start", pa.int64()), ("n_tokens", pa.int64())])
        n_docs = 0
        with store.open_output_stream(f"{at}.arrow") as ids_out, store.open_output_stream(f"{at}.docs.arrow") as docs_out:
            tokens, docs = TokenWriter(ids_out, length, encoder.kind), pa.ipc.new_file(docs_out, index)
            for batch in batches:
                starts, counts = [], []
                for ids in encoder.encode(batch.column(1).to_pylist(), end_id):
                    starts.append(tokens.tokens)
                    tokens.add(ids)
                    counts.append(tokens.tokens - starts[-1])
                docs.write_batch(pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(id_type), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())],
                    schema=index))
                n_docs += len(batch)
            tokens.close()
            docs.close()
        if n_docs:
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "tokens": [tokens.tokens], "docs": [n_docs]})
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids to ``folder`` in ascending doc_id order.

    ``folder`` must be one that all executors share. Returns the manifest: part, file, tokens, docs, one
    row per file, in order of part. Null texts are empty, null ids come first, rows that repeat an id
    follow each other. An empty table writes nothing and gives an empty manifest.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    id_type = to_arrow_type(rows.schema["doc_id"].dataType)
    made = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _writer(folder, tokenizer, end_id, length, id_type), "part long, file string, tokens long, docs long")
    return stored(made, "manifest")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
            with _open(f"{name}.arrow") as ids_in, _open(f"{name}.docs.arrow") as docs_in:
                tokens, docs = TokenFile(ids_in), pa.ipc.open_file(docs_in)
                for k in range(docs.num_record_batches):
                    found = docs.get_batch(k)
                    starts, counts = found.column("start").to_pylist(), found.column("n_tokens").to_pylist()
                    sums = [checksum(tokens.slice(s, n)) for s, n in zip(starts, counts)]
                    yield pa.RecordBatch.from_arrays(
                        [found.column("doc_id"), pa.array([s + before for s in starts], pa.int64()),
                         found.column("n_tokens"), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """Read the files back: per document doc_id, start (tokens of all documents before it), n_tokens, ids_crc32."""
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(_digest, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"))
