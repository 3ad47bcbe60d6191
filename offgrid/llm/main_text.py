"""Main text of web pages by gradient-boosted trees over DOM elements.

Spark trains the trees on elements of laid-out pages with known main text. For a page, every element
gets log-odds of holding main text from its subtree density, purpose words, depth and siblings. The
choice is then made for the whole tree: an element can stay only if its parent stays, and of all such
choices the one with the greatest sum of log-odds wins, so no menu survives inside a dropped sidebar
and no article is lost to one doubtful wrapper.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from offgrid.llm.dom import Page
from offgrid.llm.layouts import layout

# Pages whose paragraphs the training layouts use, how much of each is read, and layouts made of them.
SAMPLE_PAGES = 200
SAMPLE_CHARS = 100_000
LAYOUTS = 600
PAGES_AT_ONCE = 500

Trees = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def labelled_elements(prose: list[str], layouts: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of all elements of new layouts, and whether each holds main text in its subtree."""
    draw = random.Random(seed)
    rows, labels = [], []
    for _ in range(layouts):
        html, main = layout(prose, draw)
        page = Page(html)
        holds = np.zeros(len(page.tag), bool)
        for k, text in page.runs:
            while text in main and k >= 0:
                holds[k] = True
                k = page.parent[k]
        rows.append(page.features())
        labels.append(holds)
    return np.concatenate(rows), np.concatenate(labels)


def _flat(tree) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A Spark regression tree as arrays: feature (-1 at a leaf), threshold, left child, value; right is left + 1."""
    nodes, out = [tree._call_java("rootNode")], []
    for node in nodes:
        if node.subtreeDepth():
            out.append((node.split().featureIndex(), node.split().threshold(), len(nodes), 0.0))
            nodes += [node.leftChild(), node.rightChild()]
        else:
            out.append((-1, 0.0, 0, node.prediction()))
    feature, threshold, left, value = zip(*out)
    return np.array(feature), np.array(threshold), np.array(left), np.array(value)


def train(pages: DataFrame, html: str = "html", seed: int = 1, page_id: str = "page_id", sample_pages: int = SAMPLE_PAGES,
          sample_chars: int = SAMPLE_CHARS) -> Trees:
    """Train on ``LAYOUTS`` layouts made of the paragraphs at the start of a few pages, which a hash of the id chooses."""
    spark = pages.sparkSession
    draws = pages.where(F.length(html) > 0).withColumn("draw", F.xxhash64(F.lit(seed), F.col(page_id)))
    # only numbers from every task, then the few pages themselves
    least = [r.draw for r in draws.select("draw").orderBy("draw").limit(sample_pages).collect()]
    chosen = (draws.where(F.col("draw") <= F.lit(max(least, default=None)))
              .select("draw", F.substring(html, 1, sample_chars).alias("start")).orderBy("draw", "start").limit(sample_pages))
    prose = [text for r in chosen.collect() for _, text in Page(r.start).runs if len(text) > 60]
    features, labels = labelled_elements(prose or ["Nothing to read here, but a line of text all the same."], LAYOUTS, seed)
    table = pa.table({"features": pa.array(list(features.astype("f8"))), "label": labels.astype("f8")})
    rows = spark.createDataFrame(table).select(array_to_vector("features").alias("features"), "label")
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=seed).fit(rows.repartition(4).cache())
    return [(*_flat(tree)[:3], _flat(tree)[3] * weight) for tree, weight in zip(model.trees, model.treeWeights)]


def log_odds(features: np.ndarray, trees: Trees) -> np.ndarray:
    """Log-odds of holding main text, for each row of features."""
    total = np.zeros(len(features))
    rows = np.arange(len(features))
    for feature, threshold, left, value in trees:
        at = np.zeros(len(features), np.int64)
        while (feature[at] >= 0).any():
            inner = feature[at] >= 0
            at = np.where(inner, left[at] + (features[rows, feature[at]] > threshold[at]), at)
        total += value[at]
    return 2 * total


def decode(page: Page, odds: np.ndarray) -> str:
    """Text of the best choice of elements in which every element's parent stays too; blocks joined by newlines."""
    gain = odds.tolist()
    for k in range(len(gain) - 1, 0, -1):
        if gain[k] > 0:
            gain[page.parent[k]] += gain[k]
    stays = [True] * len(gain)
    for k in range(1, len(gain)):
        stays[k] = stays[page.parent[k]] and gain[k] > 0
    return "\n".join(text for k, text in page.runs if stays[k])


def extract(html: list[str | None], trees: Trees) -> list[str]:
    """Main text of each page; null gives an empty text."""
    out = []
    for at in range(0, len(html), PAGES_AT_ONCE):
        pages = [Page(h or "") for h in html[at:at + PAGES_AT_ONCE]]
        features = [p.features() for p in pages]
        odds = log_odds(np.concatenate(features), trees)
        edges = np.cumsum([len(f) for f in features])
        out += [decode(p, o) for p, o in zip(pages, np.split(odds, edges[:-1]))]
    return out


def main_text(pages: DataFrame, trees: Trees | None = None, page_id: str = "page_id", url: str = "url",
              html: str = "html") -> DataFrame:
    """Per page: page_id, url, text (main text, empty if none), n_chars.

    Trains on the pages unless ``trees`` are given. White space inside a block becomes one space; blocks
    follow page order. Null and empty pages have an empty text; repeated rows are read one by one. An
    empty table gives no rows.
    """
    trees = train(pages, html, page_id=page_id) if trees is None else trees
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"))
    kinds = [rows.schema[c].dataType for c in ("page_id", "url")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = extract(batch.column(2).to_pylist(), trees)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).cast(t) for k, t in enumerate(arrow)), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    arrow = [to_arrow_type(k) for k in kinds]
    return rows.mapInArrow(run, f"page_id {kinds[0].simpleString()}, url {kinds[1].simpleString()}, text string, n_chars long")
