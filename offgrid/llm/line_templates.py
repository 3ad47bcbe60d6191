"""Line deduplication by a log-template tree of fixed depth.

A line goes down the tree by its number of words and its leading words; in the leaf, words that
carry digits are variable fields and count as one wildcard. So are words that vary between lines which
are otherwise the same, such as names and months. Lines with one template ("Page 3 of 10",
"Page 4 of 10") are the same line. A template found in several documents stays in the first of them
and is dropped from the others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offgrid.llm.common import free_names, row_keys, stored

LEADING_WORDS = 2
# So many different lines must share a template before its varying words count as variable fields.
VARIANTS = 3
MIN_WORDS = 4
# Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese, Chinese.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
LETTERS_A_WORD = 2
# A word with a digit in it: a number, date, amount, code or address. It ends at letters of those scripts.
VARIABLE_FIELD = rf"(?<![^\s{UNSPACED}])[^\s\d{UNSPACED}]*+\d[^\s{UNSPACED}]*+"


def template(line: Column) -> Column:
    """A line's words with one space between them and a wildcard for every variable field."""
    # most lines are spaced evenly: a plain search finds that out faster than a pattern
    uneven = reduce(or_, [line.contains(space) for space in ("  ", "\t", "\r", "\f", "\x0B")])
    words = F.trim(F.when(uneven, F.regexp_replace(line, r"\s{2,}|[\t\r\f\x0B]", " ")).otherwise(line))
    return F.when(words.rlike("[0-9]"), F.regexp_replace(words, VARIABLE_FIELD, "<*>")).otherwise(words)


def tree_path(words: Column, leading: int = LEADING_WORDS) -> dict[str, Column]:
    """A template's way down the tree: word count, leading words and leaf, and how many words are fixed."""
    count = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1)
    wildcards = (F.length(words) - F.length(F.replace(words, F.lit("<*>")))) / 3
    spaced = F.greatest(count - wildcards, F.lit(0)).cast("int")
    letters = F.length(words) - F.length(F.regexp_replace(words, f"[{UNSPACED}]", ""))
    fixed = F.when(spaced >= MIN_WORDS, spaced).otherwise(spaced + F.floor(letters / LETTERS_A_WORD).cast("int"))
    # a short line without a letter, such as a rule, a bracket or a bare number, is no text that could recur
    fixed = F.when((fixed >= MIN_WORDS) | F.replace(words, F.lit("<*>")).rlike(r"\p{L}"), fixed).otherwise(0)
    return {"words": count, "leading": F.xxhash64(F.substring_index(words, " ", leading)),
            "leaf": F.unhex(F.md5(words)), "fixed": fixed}


def shared_templates(templates: DataFrame, parsed: DataFrame, min_words: int) -> DataFrame:
    """Leaves of the tree that differ from others in a few varying words only: words, leading, leaf, shared.

    ``shared`` stands for the template with those words masked. In a node of the tree, a word varies
    if it is far rarer at its position than the words around it in the line are at theirs. At most a
    third of a template's words may vary, and ``min_words`` must stay fixed.
    """
    node = ["words", "leading"]
    nodes = stored(parsed.where(F.col("fixed") >= min_words).groupBy(*node)
                   .agg(F.count_distinct(F.xxhash64("leaf")).alias("n")).where(F.col("n") >= VARIANTS).select(*node), "nodes")
    path = tree_path(F.col("template"))
    lines = stored(templates.select("template", *[path[n].alias(n) for n in node]).join(nodes, node).distinct()
                   .withColumn("leaf", path["leaf"]), "node-lines")
    # a cell is a word at its position in a node
    cells = (lines.select(*node, "leaf", F.posexplode(F.split("template", " ")).alias("at", "word"))
             .select(*node, "leaf", F.xxhash64(*node, "at", "word").alias("cell"), (F.col("word") == "<*>").alias("wild")))
    # Words that no other line has at their position stay behind: how many there are says all about them.
    seen = stored(cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"), "cells")
    met = (cells.join(seen, "cell").groupBy(*node, "leaf")
           .agg(F.sort_array(F.collect_list(F.struct("n", "cell", "wild"))).alias("cells"))
           .withColumn("single", F.col("words") - F.size("cells")))

    def nth(at: Column) -> Column:
        return F.when(at < F.col("single"), 1).otherwise(F.get(F.col("cells")["n"], (at - F.col("single")).cast("int")))

    usual = (nth(F.floor((F.col("words") - 1) / 2)) + nth(F.floor(F.col("words") / 2))) / 2
    masked = (met.withColumn("usual", usual).where((F.col("single") == 0) | (F.col("usual") >= VARIANTS))
              # as a variable of its own, so that the median is found once for a line, not once for each word
              .withColumn("common", F.get(F.transform(F.array("usual"), lambda u: F.filter(
                  "cells", lambda c: c["n"] * VARIANTS > u)), F.lit(0)))
              .withColumn("kept", F.sort_array(F.filter("common", lambda c: ~c["wild"])["cell"]))
              .where((F.size("kept") >= min_words) & (3 * (F.col("words") - F.size("common")) <= F.col("words")))
              .select(*node, "leaf", F.unhex(F.md5(F.array_join(F.col("kept").cast("array<string>"), " "))).alias("shared")))
    masked = stored(masked, "masked")
    common = masked.groupBy(*node, "shared").agg(F.count("*").alias("n")).where(F.col("n") >= VARIANTS).drop("n")
    return stored(masked.join(common, [*node, "shared"]).select(*node, "leaf", "shared"), "shared")


def _marks(gone: Column) -> Column:
    """A byte for each line up to the last of the sorted positions ``gone``: "1" where the line goes, else "0"."""
    before = F.concat(F.array(F.lit(-1)), gone)
    before = F.slice(before, 1, F.size(gone))
    return F.array_join(F.zip_with(gone, before, lambda g, b: F.concat(F.repeat(F.lit("0"), g - b - 1), F.lit("1"))),
                        "").cast("binary")


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str | None = "n_chars",
                min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with recurring lines dropped, plus ``lines_dropped`` (renamed if the table has one).

    A line recurs if two documents hold its template. If it has fewer than ``min_words`` words that are
    not variable fields, each missing word asks for one more document; lines without any such word always
    stay. In scripts without spaces two letters count as a word. Of the documents that hold a template, the one with the smallest doc_id (nulls
    first) keeps all its lines. Repeats inside one document stay. Every row stays, with an empty text
    if all lines were dropped; null texts stay null. ``n_chars`` is set to the new length where the
    table has that column. Rows that repeat id and text share one result.
    """
    a, b = row_keys(doc_id, text)
    # keys are made before the lines are taken apart: once for each document
    lines = (docs.select(F.col(doc_id).alias("doc_id"), a.alias("ka"), b.alias("kb"), F.col(text).alias("text"))
             .select("doc_id", "ka", "kb", F.posexplode(F.split("text", "\n")).alias("at", "line")))
    # the template is a column of its own so that it is computed once, not once for each step of the path
    lines = lines.select("doc_id", "ka", "kb", "at", template(F.col("line")).alias("template"))
    parsed = stored(lines.select("doc_id", "ka", "kb", "at", *[c.alias(n) for n, c in tree_path(F.col("template")).items()]),
                    "templates").where("fixed > 0")
    path = ["words", "leading", "leaf"]
    parsed = (parsed.join(shared_templates(lines.select("template"), parsed, min_words), path, "left")
              .withColumn("leaf", F.coalesce("shared", "leaf")).drop("shared"))
    owner = F.struct("doc_id", "ka", "kb")
    short = F.col("fixed") < min_words
    recurring = (parsed.groupBy(*path).agg(F.min(owner).alias("first"), F.max(owner).alias("last"),
                                           F.min("fixed").alias("fixed"),
                                           F.count_distinct(F.when(short, F.struct("ka", "kb"))).alias("holders"))
                 .where((F.col("first") != F.col("last")) & (~short | (F.col("holders") >= 2 + min_words - F.col("fixed"))))
                 .select(*path, F.col("first.ka").alias("fa"), F.col("first.kb").alias("fb")))
    ka, kb, gone, dropped = free_names(docs, "ka", "kb", "gone", "lines_dropped")
    drops = (parsed.join(recurring, path).where("ka != fa or kb != fb")
             .groupBy(F.col("ka").alias(ka), F.col("kb").alias(kb)).agg(F.sort_array(F.collect_set("at")).alias(gone))
             .select(ka, kb, F.size(gone).alias(dropped), _marks(F.col(gone)).alias(gone)))
    left = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: F.substring(F.col(gone), i + 1, F.lit(1)) != F.lit(b"1")), "\n")
    out = (docs.withColumns({ka: a, kb: b}).join(drops, [ka, kb], "left")
           .withColumns({text: F.when(F.col(gone).isNull(), F.col(text)).otherwise(left),
                         dropped: F.coalesce(dropped, F.lit(0))}))
    if n_chars in docs.columns:
        out = out.withColumn(n_chars, F.when(F.col(gone).isNull(), F.col(n_chars))
                             .otherwise(F.length(text)).cast(docs.schema[n_chars].dataType))
    return out.select(*docs.columns, dropped)
