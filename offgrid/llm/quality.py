"""Quality rules whose cut-offs come with a guarantee against rejecting good documents.

Each rule measures one kind of junk and rejects a document above a cut-off. Which cut-offs may be
used is decided per stratum (language) on labelled documents. Cut-offs are tightened in a fixed order,
loosest first, and each step is tested for all rules together: the exact binomial probability of
seeing so few good documents rejected, if the true rate were the allowed one, must be small. In a
fixed order this needs no correction for the number of steps; only going on after a step has failed
does. A stratum with too few labels (under about 100 good ones for four languages) gets no cut-offs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from offgrid.llm.common import free_names, row_keys, stored

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_echo_words")
# Each rule's share of words (or symbols per word) that may mark junk.
RULES = ("n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_echo_words")
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)


def _repeated_words(hashes: np.ndarray, words: list[bytes]) -> int:
    """Words in windows of eight that occur at least twice."""
    count = len(words) - REPEAT_WINDOW + 1
    if count < 2:
        return 0
    windows = hashes
    for step in (1, 2, 4):
        windows = windows[:-step] * np.int64(0x5851F42D4C957F2D) + windows[step:]
        windows ^= windows >> np.int64(31)
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    # hashes agree somewhere: name windows exactly, from words to pairs, fours and eights
    numbers: dict[bytes, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    for step in (1, 2, 4):
        names = np.unique(names[:-step] * (len(words) + 1) + names[step:], return_inverse=True)[1]
    twice = np.bincount(names)[names] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:count] += twice
    edge[REPEAT_WINDOW:] -= twice
    return int((np.cumsum(edge[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of MEASURES; words are what ASCII white space leaves."""
    text = text or ""
    data = text.encode()
    words = data.split()
    if not words:
        return (0, 0, len(data) - len(data.translate(None, SYMBOLS)), 0, 0, 0, 0)
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    lines = data.split(b"\n")
    repeated = 0
    if len(set(lines)) < len(lines):
        seen: set[bytes] = set()
        for line in lines:
            if line in seen and line.strip():
                repeated += 1
            seen.add(line)
    return (len(words), len(text) - len(data) + sum(map(len, words)), len(data) - len(data.translate(None, SYMBOLS)),
            repeated, _repeated_words(hashes, words), sum(map(bytes.isupper, words)),
            int((hashes[1:] == hashes[:-1]).sum()))


def _measured(id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(measure, batch.column("text").to_pylist()))) or [[]] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(id_type), *(batch.column(c) for c in ("stratum", "ka", "kb")),
                 *(pa.array(c, pa.int64()) for c in found)], ["doc_id", "stratum", "ka", "kb", *MEASURES])
    return run


def at_most(seen: int, trials: int, rate: float) -> float:
    """Exact binomial probability of at most ``seen`` events in ``trials`` at the given rate."""
    return math.fsum(math.exp(math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                              + k * math.log(rate) + (trials - k) * math.log1p(-rate)) for k in range(seen + 1))


def _choose(rate: float, error: float):
    """The cut-offs of one stratum, which together are proven to reject few good documents."""
    def choose(counts: pd.DataFrame) -> pd.DataFrame:
        row = {"stratum": counts["stratum"].iloc[0]}
        levels, good, bad = np.stack(counts["levels"]), counts["good"].to_numpy(), counts["bad"].to_numpy()
        rejected, stopped, allowed = np.zeros(len(counts), bool), set(), error / 2
        for k in reversed(range(len(CUTOFFS))):
            for r, rule in enumerate(RULES):
                above = levels[:, r] > k
                # a rule is of use once it catches a bad document; good ones have no say in that
                if rule in stopped or not bad[above].any():
                    continue
                new = above & ~rejected
                lost = int(good[rejected | above].sum())
                # losing good documents weighs ten times as much as missing bad ones
                gain = bad[new].sum() / bad.sum() - 10 * good[new].sum() / max(good.sum(), 1)
                if gain >= 0 and lost <= rate * good.sum() and at_most(lost, int(good.sum()), rate) <= allowed:
                    rejected, row[rule] = rejected | above, CUTOFFS[k]
                else:
                    # The others go on without this rule. It may have stopped at any step, and each of these
                    # ways on has its share of the error.
                    stopped.add(rule)
                    allowed /= 2 * len(RULES) * len(CUTOFFS)
        return pd.DataFrame([row], columns=["stratum", *RULES])
    return choose


def quality_report(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.05, error: float = 0.05,
                   doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Per document: doc_id, the measures, base_failed, kept, and the row keys ka and kb.

    ``labels`` has doc_id and quality (1 good, 0 bad). With probability 1 - ``error``, all strata
    together, the rules reject at most ``false_rejection`` of a stratum's good documents. Documents
    below 20 words or with over 30 % of their words in repeated windows fail the base rules and are not
    used for calibration. Null texts have no words; null strata form their own; labels without an id or
    with a null quality are ignored, and a document with labels of both kinds counts as bad.
    """
    ka, kb = row_keys(doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")),
                                                                 F.lit("")).alias("stratum"),
                       ka.alias("ka"), kb.alias("kb"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType
    schema = (f"doc_id {kind.simpleString()}, stratum string, ka long, kb long, "
              + ", ".join(f"{m} long" for m in MEASURES))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(rows.mapInArrow(_measured(to_arrow_type(kind)), schema).withColumn("base_failed", base), "quality")
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")))
    share = {r: F.col(r) / F.greatest(F.col("n_words"), F.lit(1)) for r in RULES}
    levels = F.array(*[sum((s > c).cast("int") for c in CUTOFFS) for s in share.values()])
    counts = (measured.where(~F.col("base_failed")).join(known, "doc_id")
              .groupBy("stratum", levels.alias("levels"))
              .agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")))
    counts = stored(counts, "quality-counts")
    # strata that could not pass even without a good document lost take no share of the error
    tried = (counts.groupBy("stratum").agg(F.sum("good").alias("good"))
             .where(F.pow(F.lit(1 - false_rejection), "good") <= error).count())
    cutoffs = counts.groupBy("stratum").applyInPandas(
        _choose(false_rejection, error / max(1, tried)), "stratum string, " + ", ".join(f"{r} double" for r in RULES))
    cutoffs = cutoffs.withColumnsRenamed({r: f"most_{r}" for r in RULES})
    above = F.lit(False)
    for r, s in share.items():
        above = above | F.coalesce(s > F.col(f"most_{r}"), F.lit(False))
    return (measured.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~above)
            .select("doc_id", *MEASURES, "base_failed", "kept", "ka", "kb"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     stratum: str = "lang") -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    a, b = free_names(docs, "ka", "kb")
    rejected = (quality_report(docs, labels, doc_id=doc_id, text=text, stratum=stratum).where("not kept")
                .select(F.col("ka").alias(a), F.col("kb").alias(b)).distinct())
    ka, kb = row_keys(doc_id, text)
    return docs.withColumns({a: ka, b: kb}).join(rejected, [a, b], "left_anti").select(*docs.columns)
