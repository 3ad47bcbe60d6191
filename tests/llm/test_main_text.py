"""Main text of hand-written pages, whose layouts the training does not make, and of pages that are hard to read."""

import os
import time

import pytest

from offgrid.llm import main_text
from offgrid.llm.dom import Page

# made-up pages: what of each belongs to the article is marked by a capital first word
PROSE = "The river rose by two metres in one night, and the lower town had to be cleared before dawn, the mayor said. "
PAGES = {
    "title": (f"<body><nav><a href=/>home</a> <a href=/n>news</a></nav><article><h1>Flood</h1><p>{PROSE * 2}</p><p>{PROSE}</p></article>"
              "<footer>copyright 2026</footer>", ["Flood", (PROSE * 2).strip(), PROSE.strip()]),
    "links": (f"<body><div class=menu><a href=/>home</a></div><main><h1>Sources of the report</h1><p>{PROSE * 2}</p><ul><li><a href=/a>"
              "Water office</a></li><li><a href=/b>Town archive</a></li></ul></main><div class=footer>imprint</div>",
              ["Sources of the report", (PROSE * 2).strip(), "Water office", "Town archive"]),
    "table": (f"<body><header class=site>the daily</header><article><h1>Levels</h1><p>{PROSE * 2}</p><table><tr><th>Town</th><th>Metres</th></tr>"
              "<tr><td>Arle</td><td>2.1</td></tr><tr><td>Bree</td><td>1.9</td></tr></table></article><aside>related news</aside>",
              ["Levels", (PROSE * 2).strip(), "Town", "Metres", "Arle", "2.1", "Bree", "1.9"]),
    "caption": (f"<body><article><h1>Dawn</h1><figure><img src=x><figcaption>The bridge</figcaption></figure><p>{PROSE * 3}</p></article>"
                "<div class=comments><p>first comment here</p></div>", ["Dawn", "The bridge", (PROSE * 3).strip()]),
}


@pytest.fixture(scope="module")
def trees(spark, sf_small):
    return main_text.train(spark.read.parquet(os.path.join(sf_small, "pages.parquet")))


@pytest.mark.parametrize("name", PAGES)
def test_articles_stay_whole(trees, name):
    html, blocks = PAGES[name]
    assert main_text.extract([html], trees)[0].split("\n") == blocks


def test_another_row_order_gives_the_same_trees(spark, sf_small, trees):
    pages = spark.read.parquet(os.path.join(sf_small, "pages.parquet")).orderBy("url").repartition(5)
    again = main_text.train(pages)
    html = [r.html for r in pages.limit(50).collect()]
    assert main_text.extract(html, again) == main_text.extract(html, trees)


def test_quotes_count_where_values_start():
    page = Page("<body><a title=Bob's>Bob's story</a><p>first para</p><p>it's more</p><p title='a > b'>and more</p><a b=\"x>end")
    assert [t for _, t in page.runs] == ["Bob's story", "first para", "it's more", "and more", "end"]


@pytest.mark.parametrize("html", ["<a " * 700_000, "<a b='" * 350_000, "<a b='" * 350_000 + ">", "<div>" * 60_000 + "</p>" * 60_000,
                                  "<svg>" + "<g>" * 60_000 + "</p></h>" * 60_000, "</ " * 500_000 + "<!--" * 9])
def test_hard_pages_are_read_in_linear_time(html):
    start = time.process_time()
    Page(html).features()
    assert time.process_time() - start < 5


def test_an_empty_table_and_repeated_rows(spark, trees):
    rows = [(1, "u", PAGES["title"][0])] * 2 + [(None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [tuple(r) for r in main_text.main_text(table, trees).collect()]
    assert len(found) == 3 and found[0] == found[1] and found[2] == (None, None, "", 0)
    assert main_text.main_text(table.limit(0), trees).count() == 0
