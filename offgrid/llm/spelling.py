"""Grouping of spelling variants: words that differ by one inserted, deleted or replaced letter.

All words are threaded into two tries, one read forwards and one backwards, whose nodes are numbered. A word
with a gap at some letter is then a pair of integers: the node of what stands before the gap and the node of
what follows. Two words with the same pair differ in that letter only; a pair with a gap meets the same pair
without one if a letter was inserted there. This finds exactly the neighbours, with no candidates to verify,
and a pair holds no more words than the alphabet has letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.llm.common import stored

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A place in a word: with its letter, or without it, which may be the first of a run of equal letters.
WHOLE, OUT, FIRST_OUT = 0, 1, 2
WORDS_AT_ONCE = 1000
# Upper trie nodes number themselves: their letters, one byte each, read as an integer.
UPPER = 7


def letter_runs(docs: DataFrame, min_length: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, run): every maximal run of at least ``min_length`` Latin letters in the whole texts, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    run = F.col("run")
    return (docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("run"))
            .withColumn("run", F.when(run.rlike("[A-Z]"), F.translate(run, CAPITALS, SMALL)).otherwise(run)))


class Numbering:
    """Node numbers along one trie for words that come in sorted order, one partition of the trie at a time.

    Nodes down to depth UPPER number themselves. Deeper ones are counted as they appear; of the word before only
    its path is remembered.
    """

    def __init__(self, partition: int) -> None:
        self._next = -(partition << 40) - 1
        self._word, self._path = b"", [0]

    def path(self, word: bytes) -> list[int]:
        """The nodes from the root to ``word``: one number for each of its beginnings, the empty one included."""
        last, path = self._word, self._path
        shared, most = 0, min(len(last), len(word))
        while shared < most and last[shared] == word[shared]:
            shared += 1
        path = path[:shared + 1]
        for depth in range(shared + 1, len(word) + 1):
            if depth <= UPPER:
                path.append(path[-1] << 8 | word[depth - 1])
            else:
                path.append(self._next)
                self._next -= 1
        self._word, self._path = word, path
        return path


def _with_paths(words: DataFrame) -> DataFrame:
    """``words`` (id, word, n) with ``nodes``: the forward trie's node of each beginning of the word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Numbering(TaskContext.get().partitionId())
        for batch in batches:
            nodes = [trie.path(w.encode("latin-1")) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.list_(pa.int64()))],
                                             ["id", "word", "n", "nodes"])

    trees = words.repartition(F.substring("word", 1, UPPER)).sortWithinPartitions("word")
    return trees.mapInArrow(run, "id long, word string, n long, nodes array<long>")


def _with_gaps(words: DataFrame) -> DataFrame:
    """Two rows for each place in each word, one with its letter left out: before, after, kind, id, n.

    ``before`` and ``after`` are the nodes around the place. All letters of a run of equal ones leave the same
    word when left out, so only the first of them is to meet the shorter word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Numbering(TaskContext.get().partitionId())
        for batch in (b.slice(at, WORDS_AT_ONCE) for b in batches for at in range(0, len(b), WORDS_AT_ONCE)):
            before, after, kind, row = [], [], [], []
            for k, (back, nodes) in enumerate(zip(batch.column("back").to_pylist(), batch.column("nodes").to_pylist())):
                back = back.encode("latin-1")
                ends, size = trie.path(back)[::-1], len(back)
                before += nodes[:-1] + nodes
                after += ends[1:] + ends
                kind += [FIRST_OUT if at == size or back[at - 1] != back[at] else OUT for at in range(size, 0, -1)]
                kind += [WHOLE] * (size + 1)
                row += [k] * (2 * size + 1)
            rows = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(before, pa.int64()), pa.array(after, pa.int64()), pa.array(kind, pa.int32()),
                 batch.column("id").take(rows), batch.column("n").take(rows)], ["before", "after", "kind", "id", "n"])

    trees = (words.select("id", F.reverse("word").alias("back"), "n", "nodes").repartition(F.substring("back", 1, UPPER))
             .sortWithinPartitions("back"))
    return trees.mapInArrow(run, "before long, after long, kind int, id long, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, near): how many of the distinct ``words`` are one letter away, and the most frequent of them.

    ``words`` has id, word and n. ``near`` is a struct of ``rank`` (its count, negated) and ``id``; ties go to the
    smallest id. Words without neighbours are left out.
    """
    gap, first = F.col("kind") != WHOLE, F.col("kind") == FIRST_OUT
    best = F.struct((-F.col("n")).alias("rank"), F.col("id"))
    # words with a gap come first, the most frequent one in front: it is the best neighbour of all others
    order = Window.partitionBy("before", "after").orderBy(~gap, F.col("n").desc(), "id")
    pair = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = _with_gaps(_with_paths(words)).select(
        "id", gap.alias("gap"), first.alias("first"), F.row_number().over(order).alias("place"),
        F.count_if(gap).over(pair).alias("gaps"), F.count_if(first).over(pair).alias("firsts"),
        F.first(best).over(pair).alias("top"), F.lead(F.when(gap, best)).over(order).alias("next"),
        F.min(F.when(first, best)).over(pair).alias("longer"), F.min(F.when(~gap, best)).over(pair).alias("shorter"))
    replaced = F.when(F.col("gap"), F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("top")))
    other = F.when(~F.col("gap"), F.col("longer")).when(F.col("first"), F.col("shorter"))
    count = (F.when(F.col("gap"), F.col("gaps") - 1 + (F.col("first") & F.col("shorter").isNotNull()).cast("int"))
             .otherwise(F.col("firsts")))
    return (found.select("id", count.alias("near"), F.least(replaced, other).alias("best")).where("near > 0")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) from (id, form): where the forms lead in the end. Each pass doubles the steps gone so far."""
    steps, moving = forms.select("id", F.col("form").alias("root")), True
    while moving:
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"),
                       "roots")
        steps, moving = moved.select("id", "root"), not moved.where("next is not null").isEmpty()
    return steps


def spelling_variants(runs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for every distinct word of ``runs`` (one row per occurrence: run).

    Words have at least ``min_length`` letters up to U+00FF and ``min_count`` occurrences (``n``). A word's
    ``form`` is the most frequent word one letter away (ties: the smallest), if that is at least ``ratio`` times
    as frequent; ``root`` is where the forms lead in the end, the word itself if it has none. ``n_near`` counts all
    words one letter away. Null and shorter runs are ignored; no runs give no rows.
    """
    counts = (runs.where(F.length("run") >= min_length).groupBy(F.col("run").alias("word"))
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    # ids in the order of the words, so that ties need no letters
    words = stored(counts.sort("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    frequent = -F.col("near.rank") >= ratio * F.col("n")
    linked = stored(words.join(near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("near.id")).alias("form"),
        F.when(frequent, -F.col("near.rank")).alias("form_n")), "near-words")
    varied = linked.where("form is not null")
    forms, roots = (words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word")) for name in ("form", "root"))
    named = (varied.select("id", "form").join(_roots(varied), "id").join(forms, "form").join(roots, "root")
             .select("id", "form_word", "root_word"))
    return linked.join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
