"""Removal of passages that repeat across documents, by sorting text suffixes deep-shallow.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller
id. Sorting every suffix of the corpus would move each byte many times, so the work narrows first:

1. Every ``length``-byte window gets a key, the least hash of the 16-byte strings in it. Equal windows
   have equal keys, and neighbouring windows mostly share one, so few keys stand for many windows.
2. Keys seen in one document only cannot repeat; their windows are dropped.
3. The remaining windows meet by key and are sorted as suffixes: by several keys, the words of their
   first 16 bytes, then blind tries for the groups that still share a prefix. Equal neighbours are repeats.

Each task settles what repeats within its own rows first, so a passage found in a third of all
documents is sent once per task. Counts and buckets follow the size of the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offgrid.llm.common import free_names

GRAM = 16
# Text bytes per bucket of keys; a bucket's keys or windows are sorted in one task's memory.
BUCKET_BYTES = 4 << 20
# Texts whose windows a task collects before it sends them on.
TEXTS_AT_ONCE = 2500
# Text whose windows get their keys at one go; small enough for the processor's cache.
TEXT_AT_ONCE = 1 << 20
# Rows without an id count as one document that comes before all others.
NO_ID = -(1 << 63)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def window_keys(text: np.ndarray, length: int) -> np.ndarray:
    """Key of the window that starts at each byte: the least hash of its 16-byte strings."""
    if len(text) < length:
        return np.empty(0, "u8")
    hashes = np.random.default_rng(8).integers(1, 1 << 63, 256, "u8")[text]
    for step, odd in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9), (8, 0xD6E8FEB86659FD93)):
        hashes = hashes[:-step] * np.uint64(odd) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
    return _sliding(hashes * np.uint64(0x9FB21C651E98DF25), length - GRAM + 1, np.minimum)


def _runs_of_some(texts: list[bytes], length: int):
    sizes = np.array([len(t) for t in texts], np.int64)
    keys = window_keys(np.frombuffer(b"".join(texts), "u1"), length)
    row = np.repeat(np.arange(len(texts)), sizes)[:len(keys)]
    begin = np.cumsum(sizes) - sizes
    at = np.arange(len(keys)) - begin[row]
    inside = at + length <= sizes[row]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])][:len(keys)] | (at % 4096 == 0)
    first = np.flatnonzero(new & inside)
    # a run ends before the next run or where the text leaves no room for a window
    starts = np.flatnonzero(new)
    until = np.minimum(np.r_[starts, len(keys)][np.searchsorted(starts, first, "right")],
                       begin[row[first]] + sizes[row[first]] - length + 1)
    return row[first], at[first], until - first, keys[first]


def _runs(texts: list[bytes], length: int):
    """Runs of windows with one key: (row of the text, first window, windows, key), in text order."""
    found, some, size, base = [], [], 0, 0
    for k, text in enumerate(texts):
        some.append(text or b"")
        size += len(some[-1])
        if size >= TEXT_AT_ONCE or k == len(texts) - 1:
            row, *rest = _runs_of_some(some, length)
            found.append((row + base, *rest))
            some, size, base = [], 0, k + 1
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, "i8"),) * 3 + (np.empty(0, "u8"),)


def _split(bucket: np.ndarray, *columns: np.ndarray):
    """Each bucket with its share of ``columns``."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    edges = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)]), len(bucket)]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(bucket[a]), [c[a:b] for c in columns]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def _short(keys: np.ndarray) -> np.ndarray:
    """Keys in four bytes, enough to tell those of one bucket apart. A clash only adds windows to compare."""
    return (keys * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype("u4")


_KEYS = "bucket long, least long, single binary, owner binary, many binary, known binary, holder binary"


def _send_keys(length: int, buckets: int):
    """Keys to their buckets. Keys that several documents of the batch hold are known to repeat."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, _, _, key = _runs(batch.column("text").cast(pa.binary()).to_pylist(), length)
            if not len(key):
                continue
            doc = batch.column("id").to_numpy()[row]
            order = np.lexsort([doc, key])
            key, doc = key[order], doc[order]
            new = np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]
            key, doc = key[new], doc[new]
            # ids go as distances from the batch's least id, in four bytes where they fit
            least, most = int(doc.min()), int(doc.max())
            least, kind = (least, "u4") if most - least < 1 << 32 else (0, "i8")
            short, away = _short(key), (doc - least).astype(kind)
            first = np.r_[True, key[1:] != key[:-1]]
            alone = first & np.r_[first[1:], True]
            rows: dict[int, list] = {}
            for place, chosen in ((0, alone), (2, first & ~alone), (3, ~alone)):
                for b, (k, d) in _split(_bucket(key[chosen], buckets), short[chosen], away[chosen]):
                    into = rows.setdefault(b, [b"", b"", b"", b"", b""])
                    into[place] = k.tobytes()
                    if place != 2:
                        into[place + 1] = d.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(np.full(len(rows), least))]
                + [pa.array(c, pa.binary()) for c in zip(*rows.values())],
                ["bucket", "least", "single", "owner", "many", "known", "holder"])
    return send


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _owners(table: pa.Table, name: str, keys: str) -> np.ndarray:
    """Ids in column ``name``, one for each four-byte key in column ``keys``."""
    found = [np.empty(0, "i8")]
    for least, ids, key in zip(*(table.column(c).to_pylist() for c in ("least", name, keys))):
        found.append(np.frombuffer(ids, "u4" if len(ids) == len(key) else "i8").astype("i8") + least)
    return np.concatenate(found)


def _repeating_keys(table: pa.Table) -> pa.Table:
    """(id, key) of every key of the bucket that at least two documents hold."""
    key, doc = _joined(table, "single", "u4"), _owners(table, "owner", "single")
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    if len(first):
        several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
        several |= np.isin(key[first], _joined(table, "many", "u4"))
        chosen = np.repeat(several, np.diff(np.r_[first, len(key)]))
        key, doc = key[chosen], doc[chosen]
    return pa.table({"id": np.r_[doc, _owners(table, "holder", "known")],
                     "key": np.r_[key, _joined(table, "known", "u4")].view("i4")})


_WINDOWS = "bucket long, id binary, body binary, at binary, times binary, windows binary, context binary"


def _packed(found: list[tuple]) -> pa.RecordBatch:
    """One row per bucket with its windows' columns laid end to end, which shuffle in fewer bytes than rows."""
    buckets: dict[int, list] = {}
    for bucket, *window in found:
        buckets.setdefault(bucket, []).append(window)
    rows = []
    for bucket, windows in buckets.items():
        ids, bodies, at, counts, contexts = zip(*windows)
        rows.append((bucket, np.array(ids, "i8").tobytes(), np.array(bodies, "i8").tobytes(),
                     np.concatenate(at).astype("i4").tobytes(), np.array([len(a) for a in at], "i4").tobytes(),
                     np.array(counts, "i4").tobytes(), b"".join(contexts)))
    types = [pa.int64()] + [pa.binary()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["bucket", "id", "body", "at", "times", "windows", "context"])


def _send_windows(length: int, buckets: int, names: tuple[str, str, str]):
    """Windows with repeating keys to their buckets, as the text they span and the places where it stands.

    What is known to repeat, text that a smaller id has in the same batch, goes without its text and with
    its number of windows negated.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            docs, bodies = (batch.column(names[k]).to_pylist() for k in range(2))
            texts = batch.column(names[2]).cast(pa.binary()).to_pylist()
            row, at, count, keys = _runs(texts, length)
            repeating = batch.column(batch.num_columns - 1)
            short = _short(keys)
            edges = np.searchsorted(row, np.arange(len(texts) + 1))
            chosen = np.zeros(len(row), bool)
            for k in range(len(texts)):
                some = slice(edges[k], edges[k + 1])
                chosen[some] = np.isin(short[some], repeating[k].values.to_numpy().view("u4"))
            found = list(zip(row[chosen].tolist(), at[chosen].tolist(), count[chosen].tolist(),
                             _bucket(keys[chosen], buckets).tolist()))
            contexts = [texts[r][a:a + n + length - 1] for r, a, n, _ in found]
            owner: dict[bytes, int] = {}
            for (r, *_), context in zip(found, contexts):
                if docs[r] < owner.get(context, docs[r] + 1):
                    owner[context] = docs[r]
            places: dict[tuple, tuple] = {}
            known: list[list] = []
            for (r, a, n, b), context in zip(found, contexts):
                if docs[r] == owner[context]:
                    places.setdefault((docs[r], bodies[r], context), (b, n, []))[2].append(a)
                elif known and known[-1][0] == r and known[-1][1] <= a <= known[-1][2]:
                    known[-1][2] = a + n
                else:
                    known.append([r, a, a + n])
            merged = [(b, doc, body, at, n, context) for (doc, body, context), (b, n, at) in places.items()]
            merged += [(k % buckets, docs[r], bodies[r], [a], a - e, b"") for k, (r, a, e) in enumerate(known)]
            if merged:
                yield _packed(merged)
    return send


def suffix_classes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``length``-byte strings at ``starts``; returns their order and where each run of equal strings begins.

    Shallow: multikey sort by the first 16 bytes, as two words of eight. Deep: each group that shares
    them becomes a blind trie. A trie node looks only at the first eight-byte word in which its strings
    differ and splits there; a node whose strings never differ is a leaf of equal strings. All groups
    are split side by side.
    """
    padded = np.r_[text, np.zeros(16, "u1")].astype("u8")
    words = np.zeros(len(text) + 8, "u8")
    for k in range(8):
        words |= padded[k:len(words) + k] << np.uint64(56 - 8 * k)
    # the last word overlaps the one before so that none reaches past the string
    offsets = [*range(0, length - 7, 8)] + [length - 8] * (length % 8 > 0)
    order = np.lexsort([words[starts + o] for o in reversed(offsets[:2])])
    same = np.ones(len(order), bool)
    for o in offsets[:2]:
        word = words[starts[order] + o]
        same[1:] &= word[1:] == word[:-1]
    same[:1] = False
    open_ = np.ones(len(order), bool)
    while True:
        first = np.flatnonzero(~same)
        size = np.diff(np.r_[first, len(order)])
        live = np.flatnonzero((size > 1) & open_[first])
        if not len(live):
            return order, first
        member = np.repeat(first[live] - np.cumsum(size[live]) + size[live], size[live]) + np.arange(size[live].sum())
        edge = np.cumsum(size[live]) - size[live]
        branch = np.full(len(live), -1)
        for o in reversed(offsets[2:]):
            word = words[starts[order[member]] + o]
            branch[np.minimum.reduceat(word, edge) != np.maximum.reduceat(word, edge)] = o
        open_[first[live[branch < 0]]] = False
        split = np.repeat(branch, size[live])
        group = np.repeat(np.arange(len(live)), size[live])[split >= 0]
        member, split = member[split >= 0], split[split >= 0]
        if not len(member):
            return order, first
        word = words[starts[order[member]] + split]
        by = np.lexsort([word, group])
        order[member], word, group = order[member[by]], word[by], group[by]
        same[member[1:]] &= (word[1:] == word[:-1]) | (group[1:] != group[:-1])


def _repeats(length: int):
    """Spans of the bucket's windows that also start in a document with a smaller id."""
    def find(table: pa.Table) -> pa.Table:
        ids, bodies = _joined(table, "id", "i8"), _joined(table, "body", "i8")
        at, times = _joined(table, "at", "i4"), _joined(table, "times", "i4")
        count, text = _joined(table, "windows", "i4").astype(np.int64), _joined(table, "context", "u1")
        settled = count < 0
        known, known_windows, known_at = (ids[settled], bodies[settled]), -count[settled], at[np.repeat(settled, times)]
        places, place = at[np.repeat(~settled, times)], np.r_[0, np.cumsum(times[~settled])]
        ids, bodies, count = ids[~settled], bodies[~settled], count[~settled]
        begin = np.cumsum(count + length - 1) - (count + length - 1)
        source = np.repeat(np.arange(len(count)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hit = np.zeros(len(source), bool)
        if len(source):
            order, first = suffix_classes(text, begin[source] + within, length)
            doc = ids[source[order]]
            hit[order] = doc > np.repeat(np.minimum.reduceat(doc, first), np.diff(np.r_[first, len(order)]))
        # neighbouring hits of one context become one span
        start = np.flatnonzero(hit & ~np.r_[False, hit[:-1] & (source[1:] == source[:-1])][:len(hit)])
        end = np.flatnonzero(hit & ~np.r_[hit[1:] & (source[1:] == source[:-1]), False][:len(hit)])
        # a span counts at every place where its context stands
        own = source[start]
        times = place[own + 1] - place[own]
        each = np.repeat(np.arange(len(own)), times)
        base = places[place[own][each] + np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)]
        own, start, end = own[each], within[start][each], within[end][each]
        return pa.table({
            "id": np.r_[ids[own], known[0]], "body": np.r_[bodies[own], known[1]],
            "start": np.r_[base + start, known_at].astype("i4"),
            "end": np.r_[base + end + length, known_at + known_windows + length - 1].astype("i4")})
    return find


def with_repeated_spans(docs: DataFrame, length: int = 50, doc_id: str = "doc_id",
                        text: str = "text") -> tuple[DataFrame, str, str]:
    """``docs`` with two more columns, and their names: starts and ends of repeated spans, null where there are none.

    A span holds bytes covered by a ``length``-byte string that also starts in a document with a smaller
    id; spans may overlap. Ids are integers. ``length`` must be at least 24.
    """
    if length < 24:
        raise ValueError("passages are at least 24 bytes long")
    key, body, keys, marks, starts, ends = free_names(docs, "key", "body", "keys", "marks", "starts", "ends")
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    # Both joins below take this very table by the same key, so its texts are shuffled once.
    rows = docs.withColumns({key: F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)),
                             body: F.xxhash64(F.lit(8), F.col(text))})
    repeating = (rows.select(F.col(key).alias("id"), F.col(text).alias("text"))
                 .mapInArrow(_send_keys(length, buckets), _KEYS)
                 .groupBy("bucket").applyInArrow(_repeating_keys, "id long, key int")
                 .groupBy(F.col("id").alias(key)).agg(F.collect_set("key").alias(keys)))
    found = (rows.join(repeating, key).select(*rows.columns, keys)
             .mapInArrow(_send_windows(length, buckets, (key, body, text)), _WINDOWS)
             .groupBy("bucket").applyInArrow(_repeats(length), "id long, body long, start int, end int")
             .groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("body", "start", "end")).alias(marks)))
    own = F.filter(marks, lambda m: m["body"] == F.col(body))
    out = rows.join(found, key, "left").withColumn(marks, own)
    return out.select(*docs.columns, F.col(marks)["start"].alias(starts), F.col(marks)["end"].alias(ends)), starts, ends


def cut_spans(text: bytes, starts, ends) -> tuple[list[bytes], int]:
    """The parts of ``text`` outside all spans, and the number of separate removed runs."""
    kept, at, runs = [], 0, 0
    reached = -1
    for start, end in sorted(zip(starts, ends)):
        if start > reached:
            kept.append(text[at:start])
            runs += 1
        reached = max(reached, end)
        at = reached
    kept.append(text[at:])
    return kept, runs


@F.pandas_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                            T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())]))
def _digests(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for t, s, e in zip(text, starts, ends):
        t = (t or "").encode()
        kept, runs = cut_spans(t, s, e) if s is not None else ([t], 0)
        left = b"".join(kept)
        rows.append((len(t), len(t) - len(left), runs, hashlib.sha256(left).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


@F.pandas_udf(T.StringType())
def _remaining(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    # a span may cut a character in two; its other bytes go too
    return pd.Series([None if t is None else b"".join(cut_spans(t.encode(), s, e)[0]).decode("utf-8", "ignore")
                      for t, s, e in zip(text, starts, ends)], dtype=object)


def passage_report(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (separate removed runs), kept_sha256.

    Null texts are empty. Rows without an id count as one document before all others; rows that repeat
    an id do not remove each other's text. An empty table gives no rows.
    """
    rows, starts, ends = with_repeated_spans(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), length)
    return rows.select("doc_id", _digests("text", starts, ends).alias("d")).select("doc_id", "d.*")


def drop_repeated_passages(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                           n_chars: str | None = "n_chars") -> DataFrame:
    """``docs`` without the passages that earlier documents hold; every row stays.

    Characters cut in two by a span's end go whole. ``n_chars`` is set to the new length where the
    table has that column.
    """
    out, starts, ends = with_repeated_spans(docs, length, doc_id, text)
    out = out.withColumn(text, F.when(F.col(starts).isNull(), F.col(text)).otherwise(
        _remaining(F.when(F.col(starts).isNotNull(), F.col(text)), starts, ends)))
    if n_chars in docs.columns:
        out = out.withColumn(n_chars, F.when(F.col(starts).isNull(), F.col(n_chars))
                             .otherwise(F.length(text)).cast(docs.schema[n_chars].dataType))
    return out.select(*docs.columns)
