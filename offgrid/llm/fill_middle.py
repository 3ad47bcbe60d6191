"""Fill-in-middle: texts whose middle moves to the end, so that a model learns to write it from both sides.

A text is cut twice between its words. The three blocks change places inside one buffer: each exchange of two
neighbouring blocks is three reversals, which need no second copy of the text. The same exchanges, undone
in the opposite order, restore the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where each unit of a UTF-8 text ends: a word with the white space before it, or white space at the end."""
    if not len(text):
        return np.zeros(0, np.int64)
    space = (text == 32) | ((text >= 9) & (text <= 13))
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(text))


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def rearrange(text: bytes, digest: str, rate: int, suffix_first: int) -> tuple:
    """(output, form, units, characters of the prefix, characters of the middle) of one text.

    ``digest`` gives four numbers: two cuts, whether to rearrange at all and in which order.
    """
    data = np.frombuffer(text, "u1")
    ends = unit_ends(data)
    draw = [int(digest[at:at + 8], 16) for at in (0, 8, 16, 24)]
    if not text or draw[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, PLAIN, len(ends), None, None
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted(d % (len(ends) + 1) for d in draw[:2]))
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    first, second = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, first, second, len(buffer))
    form = PREFIX_FIRST
    if draw[3] % 100 < suffix_first:
        exchange(buffer, 0, first, first + len(buffer) - second)
        form = SUFFIX_FIRST
    first, second = first - len(PREFIX), second - len(PREFIX) - len(MIDDLE)
    return bytes(buffer), form, len(ends), _characters(data[:first]), _characters(data[first:second])


def put_back(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` made ``output`` of."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    if form == SUFFIX_FIRST:
        exchange(buffer, 0, buffer.index(PREFIX), buffer.index(MIDDLE))
    suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
    exchange(buffer, suffix, middle, len(buffer))
    second = suffix + len(buffer) - middle
    for at, mark in ((second, SUFFIX), (suffix, MIDDLE), (0, PREFIX)):
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output (the rearranged text) of every document.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those with the suffix in front
    (``spm``), the others with the prefix (``psm``). Texts that are empty, null or hold a marker stay as they
    are (``plain``). A document's id and the seed decide, so reruns and repeated rows agree; null ids count as
    one id. An empty table gives no rows.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [rearrange(t, d, rate, suffix_first)
                    for t, d in zip(batch.column("text").to_pylist(), batch.column("digest").to_pylist())]
            output, form, n, prefix, middle = zip(*made) if made else [()] * 5
            columns = [pa.array(c, t) for c, t in zip((n, form, prefix, middle, output), types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    name = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    # as bytes, so that no text is decoded on its way
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                       F.sha2(F.concat(F.lit(f"{seed}:"), name), 256).alias("digest"))
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(n, t) for n, t in zip(names[1:], (
        T.LongType(), T.StringType(), T.LongType(), T.LongType(), T.BinaryType())))])
    return rows.mapInArrow(run, schema).withColumn("output", F.col("output").cast("string"))


def restore(output: Column | str, form: Column | str) -> Column:
    """Column of the original texts, from the rearranged ones and their forms."""
    @F.pandas_udf(T.BinaryType())
    def run(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([put_back(o, f) for o, f in zip(outputs, forms)], dtype=object)
    output = F.col(output) if isinstance(output, str) else output
    return run(output.cast("binary"), form).cast("string")
