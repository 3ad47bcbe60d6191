"""Texts are cut and rearranged like plain slices say, and restored exactly."""

import hashlib
import random
import re

import pytest

from offgrid.llm import fill_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_slices(doc_id, text: str | None) -> tuple:
    text, units = text or "", UNITS.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    # made-up texts: markers and parts of markers, odd white space, letters of several bytes, a very long one
    parts = ["<P", ">", "<", "P>", "<<S", "M", "é日𝄞", " ", "\n\n", "\x0b", "\x1c", " ", "word", "of", " and "]
    made = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(400)]
    return [None, "", " ", "x", "<P>", "a <M> b", "naïve " * 400_000, *made]


def test_rearranged_and_restored(spark, texts):
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "no id here", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = fill_middle.fill_in_middle(docs)
    found = made.withColumn("back", fill_middle.restore("output", "form")).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = "no id here" if r.doc_id is None else texts[r.doc_id]
        assert tuple(r)[:-1] == by_slices(r.doc_id, text) and r.back == (text or "")


def test_an_empty_table(spark):
    made = fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))
    assert made.withColumn("back", fill_middle.restore("output", "form")).count() == 0


def test_exchange_of_blocks():
    for a in range(4):
        for b in range(4):
            buffer = bytearray(b"<" + b"abc"[:a] + b"xyz"[:b] + b">")
            fill_middle.exchange(buffer, 1, 1 + a, 1 + a + b)
            assert buffer == b"<" + b"xyz"[:b] + b"abc"[:a] + b">"
