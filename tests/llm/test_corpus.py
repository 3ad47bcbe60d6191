"""Each corpus operator against a plain loop on small made-up rows: nulls, empty and long texts, ties, repeats."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offgrid.llm import bpe, exact, jobs, line_templates, main_text, packing, passages, quality, sharding, simhash
from offgrid.llm import token_files, tokens
from offgrid.llm.common import stored
from offgrid.llm.dom import Page
from offgrid.llm.layouts import layout
from offgrid.llm.tokens import read_tokenizer
from offgrid.session import scratch_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, key string"


def made_up_texts() -> list:
    """Made up for the tests: copies, near copies, shared passages, odd white space, one very long text."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(1, 9))) for _ in range(400)] + ["É1", "naïve", "a_b", "日本"]
    prose = [" ".join(draw.choices(vocabulary, k=n)) for n in (5, 30, 80, 200, 60, 90)]
    shared = " ".join(draw.choices(vocabulary, k=40))
    long = "\n".join(" ".join(draw.choices(vocabulary, k=12)) for _ in range(900))
    return [None, "", "", " \n\t", "a", *prose, prose[2], prose[2].upper(), prose[3] + " end", f"{prose[4]} {shared}",
            f"{shared} {prose[5]}", long, long + " more", "x  y   z\n\n\nw  ", "Page 3 of 10 in all\nown line here",
            "Page 4 of 10 in all\nanother line there", "<|endoftext|> it's\r\n  'll", "aaaa" * 60, "aaaa" * 50]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, (None, "en", "fr")[k % 3], None if k == 4 else f"s{k % 2}", len(t or ""), "x", "y", "z")
            for k, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "made-up")


@pytest.fixture(scope="module")
def repeated(docs):
    """The same table with every row twice and two rows without an id."""
    return docs.union(docs).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def encoded(name: str, texts: list) -> list:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]


def test_shards_are_equal_and_gapless(docs, texts):
    rows = sharding.interleave(docs, shards=4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_exact_copies(docs, texts):
    normal = [(t or "").encode().lower() for t in texts]
    for block in (7, 8192):
        found = by_id(exact.dedup_exact(docs, block_bytes=block))
        for k, text in enumerate(normal):
            group = [i for i, other in enumerate(normal) if other == text]
            assert tuple(found[k]) == (k, max(group), len(group), k == max(group), hashlib.sha256(text).hexdigest())


def test_one_of_repeated_rows_stays(repeated, texts):
    rows = exact.dedup_exact(repeated).collect()
    assert len(rows) == 2 * len(texts) + 2
    assert sum(r.kept for r in rows) == len({(t or "").encode().lower() for t in texts})


def test_recurring_lines(docs, texts):
    rows = by_id(line_templates.dedup_lines(docs))
    three, four = (next(k for k, t in enumerate(texts) if t and t.startswith(f"Page {n}")) for n in (3, 4))
    assert rows[three].text == texts[three]
    assert (rows[four].text, rows[four].lines_dropped, rows[four].n_chars) == ("another line there", 1, 18)
    assert rows[0].text is None and rows[1].text == "" and len(rows) == len(texts)


def test_short_lines_recur_in_more_documents(spark):
    # made-up lines, each with the number of documents from which on it is dropped
    lines = {"All rights reserved.": 3, "Page {} of 10": 4, "Menu": 5, "版权所有，未经许可不得转载": 2, "第{}页，共10页": 4,
             "สงวนลิขสิทธิ์": 2, "---": 99, "{}": 99, "": 99}
    rows = [(100 * k + n, "\n".join([line.replace("{}", str(n))] * 2), least)
            for k, (line, least) in enumerate(lines.items()) for n in range(min(least, 8))]
    table = spark.createDataFrame(rows, "doc_id long, text string, least int")
    for r in line_templates.dedup_lines(table).collect():
        assert r.lines_dropped == (2 if r.doc_id % 100 and r.least < 99 else 0), r
    for r in line_templates.dedup_lines(table.where("doc_id % 100 < least - 1")).collect():
        assert r.lines_dropped == 0, r


def test_names_in_recurring_lines_are_variable_fields(spark):
    # made-up lines: two templates with names in one node of the tree, and lines that only begin alike
    lines = [*(f"Posted by {name} in Local News today" for name in ("Anna", "Tom", "Eve", "Anna")),
             *(f"Posted by {name} for our readers abroad" for name in ("Ina", "Bo", "Al")),
             "Posted by ship it came late again", "Posted by mail they were lost forever", "Posted by hand nobody ever saw them"]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = by_id(line_templates.dedup_lines(table))
    assert [found[k].lines_dropped for k in range(len(lines))] == [0, 1, 1, 1, 0, 1, 1, 0, 0, 0]


def test_one_document_with_very_many_recurring_lines(spark):
    # made-up lines, all of them in both documents, with one line of its own in between and at the end
    lines = [f"{w} recurring line of the longer kind" for w in ("".join(chr(97 + k // 26 ** i % 26) for i in range(4))
                                                                 for k in range(200_000))]
    own = [*lines[:100_000], "between", *lines[100_000:], "at the end"]
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(own))], "doc_id long, text string")
    found = by_id(line_templates.dedup_lines(table))
    assert (found[1].lines_dropped, found[2].lines_dropped, found[2].text) == (0, 200_000, "between\nat the end")


def test_near_duplicates_against_all_pairs(docs, texts):
    prints = []
    for t in texts:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0)
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    for parts in (None, 2):
        found = by_id(simhash.near_duplicates(docs, parts=parts))
        assert [(found[k].fingerprint, found[k].component_id) for k in range(len(texts))] == [
            (f"{p:016x}", c) for p, c in zip(prints, component)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(component)


@pytest.mark.parametrize("parts", [2, 3])
def test_anchors_meet_every_pair_within_five_bits(parts):
    draw = np.random.default_rng(1)
    import pyarrow as pa
    a = draw.integers(0, 1 << 63, 300, "u8")
    b = a.copy()
    for _ in range(5):
        b ^= np.uint64(1) << draw.integers(0, 64, 300).astype("u8")
    at = {}
    for batch in simhash._to_anchors(parts)([pa.RecordBatch.from_arrays([pa.array(np.r_[a, b].view("i8"))], ["print"])]):
        for anchor, own, home in zip(*(c.to_pylist() for c in batch.columns)):
            at.setdefault(own, (set(), set()))[not home].add(anchor)
    for x, y in zip(a.view("i8").tolist(), b.view("i8").tolist()):
        assert at[x][0] & (at[y][0] | at[y][1])


def test_repeated_passages_against_a_loop(docs, texts):
    seen, found = set(), by_id(passages.passage_report(docs))
    for k, text in enumerate(texts):
        data = (text or "").encode()
        own, gone = {data[i:i + 50] for i in range(len(data) - 49)}, np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49):
            if data[i:i + 50] in seen:
                gone[i:i + 50] = True
        seen |= own
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        assert tuple(found[k]) == (k, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


def test_suffix_classes_match_plain_grouping():
    draw = np.random.default_rng(2)
    text = np.r_[draw.integers(0, 2, 400), np.tile(draw.integers(0, 2, 90), 4)].astype("u1")
    starts = np.arange(len(text) - 50)
    order, first = passages.suffix_classes(text, starts, 50)
    groups = {frozenset(order[a:b].tolist()) for a, b in zip(first, np.r_[first[1:], len(order)])}
    plain: dict[bytes, set] = {}
    for s in starts.tolist():
        plain.setdefault(text[s:s + 50].tobytes(), set()).add(s)
    assert groups == {frozenset(v) for v in plain.values()}


def test_remembered_pieces_are_bounded_in_bytes(monkeypatch):
    # made-up paragraphs without spaces, and short words
    draw = random.Random(5)
    texts = ["".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(2000)) + " ab" + str(k) + ", c。" for k in range(450)]
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 30_000)
    encoder = tokens.PieceEncoder(read_tokenizer("byte_bpe_50k.json"))
    found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts, 2)]
    assert found == [ids.tolist() for ids in encoded("byte_bpe_50k.json", texts)]
    assert max(map(len, encoder._ids)) <= tokens.LONGEST_REMEMBERED
    assert encoder._size == encoder._memory(encoder._ids) < 30_000 + 200 * 1000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    # made up for the test: every character up to the wide space, in and between words of both cases
    texts = [f"Word{c}été{c}it's {c}ÀÉß, {c}{c}x" for c in map(chr, range(0x3001)) if c.isspace() or ord(c) < 0x370]
    encoder = tokens.PieceEncoder(read_tokenizer(name))
    found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts, 2)]
    assert found == [ids.tolist() for ids in encoded(name, texts)]


def test_a_word_is_encoded_once_whatever_space_precedes_it(monkeypatch):
    encoder, asked = tokens.PieceEncoder(read_tokenizer("word_bpe_49k.json")), []
    encode = encoder.encode_pieces
    monkeypatch.setattr(encoder, "encode_pieces", lambda pieces: asked.extend(pieces) or encode(pieces))
    encoder.encode(["word word\nword\tword", "\u00a0word\n\n\n  word, word"])
    assert sorted(asked) == [",", "word"]


def test_token_files_round_trip(spark, docs, texts):
    want = encoded("byte_bpe_50k.json", texts)
    manifest = token_files.write_token_files(docs, scratch_path(spark, f"tokens-{random.random()}"),
                                             read_tokenizer("byte_bpe_50k.json"), end_id=2, length=16)
    found, start = by_id(token_files.read_documents(manifest)), 0
    for k, ids in enumerate(want):
        assert tuple(found[k]) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_is_whole_and_gapless(docs, texts):
    want = encoded("word_bpe_49k.json", texts)
    rows = packing.pack(docs, read_tokenizer("word_bpe_49k.json"), end_id=2, length=64).collect()
    pieces, sequences = {k: [] for k in range(len(texts))}, {}
    for r in rows:
        pieces[r.doc_id].append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and r.doc_tokens == len(want[r.doc_id])
    assert all([i for _, ids in sorted(pieces[k]) for i in ids] == want[k].tolist() for k in pieces)
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1].tolist()] and ends[-1] <= 64
    assert sum(sum(n for _, n in own) < 64 for own in sequences.values()) <= 1


def test_bpe_matches_library_and_decodes(docs, texts):
    ranks = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.RankedMerges(ranks).ranks, special_tokens={})
    coded = bpe.encode_texts(docs, ranks, decoded="at_once")
    for r in coded.withColumn("back", bpe.decode("ids", ranks)).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.back) == bytes(r.at_once) == text.encode()


def test_quality_measures_and_guarantee(spark):
    draw = random.Random(7)
    text = "one two three four five six seven eight nine\n" * 2 + "*#  x\n \n \n"
    assert quality.measure(text)[:5] == (20, 75, 2, 1, 18)
    # made-up documents: half are shouted, which the labels call bad
    rows = [(k, " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(30)), "en", k % 2) for k in range(6000)]
    rows = [(k, t if good else t.upper(), lang, good) for k, t, lang, good in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = {r.doc_id: r.kept for r in quality.quality_report(table.drop("quality"), table.select("doc_id", "quality")).collect()}
    assert all(found[k] == bool(good) for k, _, _, good in rows)
    assert quality.at_most(0, 10, 0.1) == pytest.approx(0.9 ** 10)


def test_quality_cutoffs_with_few_labels(spark):
    # made-up documents in four languages, 130 good ones each; the bad ones have a symbol at every second word
    rows = [(k, " ".join(f"w{k}x{n}" + "#" * (k % 14 == 0 and n % 2) for n in range(30)), f"l{k % 4}", int(k % 14 > 0))
            for k in range(560)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    # one more such document without a label, with fewer symbols
    more = spark.createDataFrame([(999, " ".join(f"v{n}" + "#" * (n % 5 == 0) for n in range(30)), "l0")],
                                 "doc_id long, text string, lang string")
    report = quality.quality_report(table.drop("quality").union(more), table.select("doc_id", "quality"))
    found = {r.doc_id: r.kept for r in report.collect()}
    assert not found.pop(999) and all(found[k] == bool(good) for k, _, _, good in rows)


def test_quality_cutoffs_hold_their_guarantee():
    # made-up counts: a tenth of all good documents is above any cut-off of the first rule, none of the second
    draw, wrong = np.random.default_rng(5), 0
    for _ in range(400):
        lost = int(draw.binomial(150, 0.1))
        counts = pd.DataFrame({"stratum": "s", "levels": [[10, 0, 0, 0, 0], [0] * 5, [10, 10, 0, 0, 0]],
                                       "good": [lost, 150 - lost, 0], "bad": [400, 0, 20]})
        wrong += quality._choose(0.05, 0.05)(counts)["n_symbols"].notna().iloc[0]
    assert wrong <= 0.05 * 400


def test_main_text_on_held_out_layouts(spark):
    draw = random.Random(11)
    prose = [" ".join("".join(draw.choices("etaoin", k=5)) for _ in range(draw.randint(12, 90))) for _ in range(80)]
    pages = [layout(prose, draw) for _ in range(150)]
    table = spark.createDataFrame([(k, "u", h) for k, (h, _) in enumerate(pages)] + [(900, None, None), (901, "u", "")],
                                  "page_id long, url string, html string")
    trees = main_text.train(table)
    score = 0.0
    found = {r.page_id: r for r in main_text.main_text(table, trees).collect()}
    for k, (_, main) in enumerate(pages):
        got = set(found[k].text.split("\n"))
        score += 2 * len(got & main) / (len(got) + len(main))
    assert score / len(pages) > 0.93
    assert found[900].text == "" and found[901].n_chars == 0


def test_page_reader_decodes_and_cuts_blocks():
    page = Page('<body><h1>A &amp;\n B</h1><p>one<br>two<p>three<!-- no --><script>var t="</p>";</script> four</body>')
    assert [t for _, t in page.runs] == ["A & B", "one two", "three four"]


@pytest.mark.parametrize("before", [
    "<script>for(i=0;i<n;i++){t+=i}</script>", "<script>var s = '<!--';</script>", "<style>a:after{content:'<b \"'}</style>",
    "<SCRIPT>if (a</b/.exec(c)) d = '</scripts>'</Script >", "<title>a <b</title>", "<textarea><!-- </textarea>",
    "<div><button>Menu</div>", "<button>Menu", "<div><select><option>Menu</div>", "<select><option>Menu", "<svg><path d='M0'>",
    "<button><div>Menu</div></button>", "<svg><g><text>Menu</text></g></svg>", "<template><p>Menu</p></template>",
    "<svg><foreignObject><div>Menu</div></foreignObject></svg>", "<object><object>Menu</object><p>Menu</p></object>"])
def test_page_reader_goes_on_after_scripts_and_controls(before):
    page = Page(f"<body>{before}<p>The story</p><script>end()</script><p>goes on")
    assert [t for _, t in page.runs] == ["The story", "goes on"]


def test_all_siblings_count_for_the_share_of_a_tag():
    page = Page("<body>" + "<p>a</p>" * 60 + "<div>b</div>" * 20)
    assert page.features()[2:, 6] == pytest.approx([0.75] * 60 + [0.25] * 20)


def test_empty_tables(docs):
    none = docs.limit(0)
    definition = read_tokenizer("word_bpe_49k.json")
    for df in (sharding.interleave(none), exact.dedup_exact(none), line_templates.dedup_lines(none),
               simhash.near_duplicates(none), passages.passage_report(none), packing.pack(none, definition, 2),
               quality.quality_report(none, none.select("doc_id", F.lit(1).alias("quality")))):
        assert df.count() == 0


def test_repeated_rows_and_missing_ids(repeated, texts):
    count = 2 * len(texts) + 2
    labels = repeated.select("doc_id", F.lit(1).alias("quality"))
    for df in (sharding.interleave(repeated), line_templates.dedup_lines(repeated), simhash.near_duplicates(repeated),
               passages.passage_report(repeated), quality.quality_report(repeated, labels),
               passages.drop_repeated_passages(repeated)):
        assert df.count() == count


def test_jobs_read_whole_tables(spark, sf_small):
    count = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()
    assert jobs.stratified_shards(spark, sf_small).count() == count
    assert jobs.quality_verdicts(spark, sf_small).count() == count
