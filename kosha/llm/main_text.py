"""Main text of web pages, by gradient-boosted trees over the blocks of each page.

The trees learn from pages whose authors mark the article (``<article>``,
``<main>`` and the like).  Every block becomes a row of features: how much text
lies below it, how dense it is, how much of it is links, how it compares with its
siblings, and what its tag, class and id say.  Training also sees the marked
articles in other layouts, with and without names, among texts of other pages.
Blocks are then chosen together: a block stays only inside blocks that stay.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.llm.page_layouts import arranged_page
from kosha.llm.page_nodes import FEATURES, PageNodes
from kosha.llm.words import text_slices
from kosha.session import scratch_dir, ship_package


# Other layouts made of each sampled article.
LAYOUTS = 4


class BoostedTrees:
    """Fitted trees as arrays: a node tests ``feature <= threshold``; leaves point at themselves."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, right: np.ndarray, value: np.ndarray, roots: list[int]):
        self.feature, self.threshold, self.left, self.right, self.value, self.roots = feature, threshold, left, right, value, roots

    @classmethod
    def of_model(cls, model) -> BoostedTrees:
        rows, roots = [], []
        for tree, weight in zip(model.trees, model.treeWeights):
            roots.append(len(rows))
            waiting = [tree._call_java("rootNode")]
            rows.append(None)
            places = [roots[-1]]
            while waiting:
                node, place = waiting.pop(), places.pop()
                # Spark ML's log-odds are twice the weighted sum of its trees.
                value = 2 * weight * node.prediction()
                if node.subtreeDepth() == 0:
                    rows[place] = (0, 0.0, place, place, value)
                    continue
                rows[place] = (node.split().featureIndex(), node.split().threshold(), len(rows), len(rows) + 1, value)
                waiting += [node.leftChild(), node.rightChild()]
                places += [len(rows), len(rows) + 1]
                rows += [None, None]
        return cls(*(np.array(column) for column in zip(*rows)), roots)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(features)), np.arange(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            while True:
                below = np.where(features[every, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
                if (below == at).all():
                    break
                at = below
            total += self.value[at]
        return total


def by_name_only() -> BoostedTrees:
    """What to judge by where no page marks its article: blocks named as surroundings go."""
    around = FEATURES.index("around")
    return BoostedTrees(*map(np.array, ([around, 0, 0], [0.5, 0.0, 0.0], [1, 1, 2], [2, 1, 2], [0.0, 1.0, -1.0])), [0])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("html")):
            nodes = PageNodes(part.to_pylist())
            marked = nodes.marked_leaves()
            yield _rows(nodes, marked)
            texts = np.array(nodes.texts, dtype=object)
            articles = [texts[(nodes.page == page) & marked].tolist() for page in range(len(part))]
            draw, pages, wanted = random.Random(len(texts)), [], []
            for page in range(len(part) * LAYOUTS):
                article = articles[page % len(part)]
                others = [text for text in draw.choice(articles) + draw.choice(articles) if text not in article]
                if article and others:
                    size = draw.randint(1, len(article))
                    pages.append(arranged_page(draw, article[:size], others))
                    wanted.append(set(article[:size]))
            if pages:
                nodes = PageNodes(pages)
                yield _rows(nodes, np.array([text in wanted[page] for text, page in zip(nodes.texts, nodes.page)]))


def _rows(nodes: PageNodes, wanted: np.ndarray) -> pa.RecordBatch:
    labels = nodes.labels(wanted)
    rows = pa.array(list(nodes.features()[labels >= 0]), pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(labels[labels >= 0].astype(np.float64)), rows], names=["label", "features"])


def fit_main_text(pages: DataFrame, sample_pages: int = 1000, trees: int = 20, depth: int = 5) -> BoostedTrees:
    """Fit the trees on ``sample_pages`` different pages, chosen by a hash of the page and the same on every run."""
    spark = pages.sparkSession
    ship_package(spark)
    path = scratch_dir(spark, "page-blocks")
    hashed = pages.where("html is not null").select("html", F.xxhash64("html").alias("hash"))
    lowest = hashed.select("hash").distinct().orderBy("hash").limit(sample_pages)
    chosen = hashed.join(F.broadcast(lowest), "hash").groupBy("hash").agg(F.first("html").alias("html")).select("html")
    chosen.repartition(8).mapInArrow(_training_rows, "label double, features array<double>").write.parquet(path)
    rows = spark.read.parquet(path).select("label", array_to_vector("features").alias("features"))
    if rows.select("label").distinct().count() < 2:
        return by_name_only()
    return BoostedTrees.of_model(GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, cacheNodeIds=False).fit(rows))


def _main_text(model: BoostedTrees):
    @arrow_udf("string")
    def main_text(pages: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(pc.fill_null(pages, "")):
            nodes = PageNodes(part.to_pylist())
            kept = nodes.kept_leaves(model.log_odds(nodes.features()))
            ends = np.searchsorted(kept, nodes.bounds)
            found += [" ".join(nodes.texts[node] for node in kept[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(found, pa.string())

    return main_text


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``text``: the article of the page in ``html``, without what surrounds it.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments of readers go.  Character references are decoded, white space
    inside a block becomes one space, and blocks are joined by one space.

    Null and empty pages, and pages without an article, get an empty text.
    Repeated rows are each treated alike, an empty table stays empty, and other
    columns pass through; a column already named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    return pages.withColumn("text", _main_text(model)("html"))


def main_text_job(spark, base_dir: str) -> DataFrame:
    """Extract the article of every stored web page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_main_text(pages)).select("page_id", "url", "text")
    return found.withColumn("n_chars", F.length("text").cast("long"))
