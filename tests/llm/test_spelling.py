"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

from offgrid.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter tells the words apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_against_all_pairs(spark):
    draw = random.Random(6)
    # made-up words: few letters, so that runs of equal ones and ties are common, some very long
    bases = ["".join(draw.choices("abé", k=draw.choice([7, 8, 9, 15]))) for _ in range(60)] + ["a" * 3000]
    words = set(bases)
    for _ in range(6):
        for word in draw.choices(sorted(words), k=60):
            at = draw.randrange(len(word))
            words.add(word[:at] + draw.choice(["", "a", "b", "ÿ", word[at] * 2]) + word[at + draw.randint(0, 1):])
    counts = {w: draw.choice([1, 2, 3, 30, 400]) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",), ("short",), ("short",)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "run string")).collect()}
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) >= 7}
    assert found.keys() == counts.keys()
    form = {}
    for word, n in counts.items():
        others = [v for v in counts if near(word, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        r = found[word]
        assert (r.n, r.n_near, r.form, r.form_n) == (n, len(others), form[word], counts.get(form[word]))
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert Counter(bool(f) for f in form.values())[True] > 20


def test_letter_runs(spark):
    texts = [(1, "The ÉCOLE-normale, STRASSEN strasseńx ab1cdefghij"), (2, None), (3, ""), (None, "Something")]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [tuple(r) for r in runs] == [(1, "normale"), (1, "strassen"), (1, "strassen"), (1, "cdefghij"), (None, "something")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([("short",)], "run string")).count() == 0
