"""Mixtures meet their targets, whatever the sizes, and every row is taken about as often as expected."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offgrid.llm import mixing


def plain_targets(sizes: dict, weights: dict, most: int) -> dict:
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / rest for s in sizes}
        above = {s for s in sizes if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def mixed(rows):
    docs = rows.withColumn("size", mixing.word_count(F.col("text")))
    return mixing.mix(docs, lambda s: mixing.cycled_weights(s, (5, 2, 1)), most=3)


@pytest.fixture(scope="module")
def rows(spark):
    # made-up texts: one source with a third of all rows, tiny sources, one without words, sizes from 0 to 3,000 words
    texts = [(k, "w " * ((k * 37) % 90 + (3000 if k % 500 == 7 else 0)), None if k % 9 == 8 else f"s{k % 3 and k % 9}", "x", 1)
             for k in range(3000)]
    odd = [(9000, None, "empty", "x", 1), (9001, " \t\n", "empty", "x", 1), (9002, "one\x0btwo three", "tiny", None, 1),
           (9003, "x", "", "x", 1), (9003, "x", "", "x", 1), (None, "a b c", "s1", "x", 1)]
    return spark.createDataFrame(texts + odd, "doc_id long, text string, source string, block string, target int")


def test_sources_meet_their_targets(rows):
    found = mixed(rows).collect()
    assert len(found) == rows.count()
    taken, sizes, longest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        expected = r.target / r.source_size if r.source_size else 0
        assert int(expected) <= r.copies <= min(3, int(expected) + 1)
        taken[r.source] += r.copies * r["size"]
        sizes[r.source] += r["size"]
        longest[r.source] = max(longest[r.source], r["size"])
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    for source in order:
        assert target[source] == pytest.approx(want[source])
        # documents are taken whole, so half of one may be missing
        assert taken[source] == pytest.approx(want[source], rel=0.02, abs=longest[source] / 2), source
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))


def test_reruns_agree_and_rows_repeat(rows):
    plan = mixed(rows).select("doc_id", "source", "copies")
    again = mixed(rows.repartition(7)).select("doc_id", "source", "copies")
    assert sorted(map(str, plan.collect())) == sorted(map(str, again.collect()))
    assert mixing.repeat_rows(plan).count() == plan.agg(F.sum("copies")).first()[0]


def test_an_empty_table(rows):
    assert mixed(rows.limit(0)).count() == 0
