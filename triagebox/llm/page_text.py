"""The main text of web pages: gradient-boosted trees over page nodes with hierarchical decoding.

The trees judge every block and every run of text. The choice for a page is then made as a whole:
a node can only be kept inside kept nodes, so what is dropped takes all it holds with it, and
among all such choices the most likely one is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from triagebox.llm.page_layouts import Layout
from triagebox.llm.page_tree import PageTree, measures
from triagebox.sources.tables import read_table

TRAINING_PAGES = 600
TREES = 20
DEPTH = 5
PAGES_AT_ONCE = 256


@dataclass(frozen=True)
class Forest:
    """Boosted trees as arrays: an inner node sends rows above ``limit`` to ``right``, a leaf to itself."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(cls, model: GBTClassificationModel) -> Forest:
        rows: list[list[float]] = []

        def add(node, weight: float) -> int:
            at = len(rows)
            rows.append([0, np.inf, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                rows[at][:4] = split.featureIndex(), split.threshold(), add(node.leftChild(), weight), add(node.rightChild(), weight)
            return at

        roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
        feature, limit, left, right, value = np.array(rows).T
        return cls(feature.astype(int), limit, left.astype(int), right.astype(int), value, np.array(roots))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = np.where(rows[each, self.feature[at]] > self.limit[at], self.right[at], self.left[at])
            total += self.value[at]
        return 2 * total


def kept_runs(page: PageTree, log_odds: np.ndarray) -> list[str]:
    """The texts of the most likely choice in which every kept node lies inside kept nodes."""
    gain = log_odds.tolist()
    for i in range(len(gain) - 1, 0, -1):
        gain[page.parent[i]] += max(0.0, gain[i])
    kept = [True] * len(gain)
    for i in range(1, len(gain)):
        kept[i] = kept[page.parent[i]] and gain[i] > 0
    return [text for text, keep in zip(page.text, kept, strict=True) if keep and text is not None]


def labelled_nodes(seed: int) -> tuple[list[list[float]], list[float]]:
    """Measures and labels of a made-up page's nodes: 1 where a node is or holds main text."""
    page = PageTree(Layout(seed).page())
    label = [float(text is not None and up in page.marked) for text, up in zip(page.text, page.parent, strict=True)]
    for i in range(len(label) - 1, 0, -1):
        label[page.parent[i]] = max(label[page.parent[i]], label[i])
    return measures(page), label


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> Forest:
    """Trees grown on ``pages`` made-up layouts."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                features, label = labelled_nodes(int(seed))
                yield pd.DataFrame({"features": features, "label": label})

    rows = spark.range(0, pages, 1, 2).mapInPandas(nodes, "features array<double>, label double")
    rows = rows.select(array_to_vector("features").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(rows)
    rows.unpersist()
    return Forest.of(model)


def extract_text(pages: DataFrame, forest: Forest | None = None) -> DataFrame:
    """page_id, url, text, n_chars for every row of ``pages``.

    References are decoded, white space inside a block becomes one space, and blocks are joined in
    page order by an empty line. A missing or empty page, and one without main text, gives an empty
    text. Repeated rows are treated alike. An empty table gives an empty result. Other columns are
    ignored.
    """
    forest = forest or train(pages.sparkSession)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.iloc[start : start + PAGES_AT_ONCE]
                trees = [PageTree(html or "") for html in part["html"]]
                rows = [measures(tree) for tree in trees]
                odds = np.split(forest.log_odds(np.array([row for page in rows for row in page])), np.cumsum([len(page) for page in rows])[:-1])
                texts = ["\n\n".join(kept_runs(tree, own)) for tree, own in zip(trees, odds, strict=True)]
                ids = part["page_id"].astype("Int64")
                yield pd.DataFrame({"page_id": ids, "url": part["url"], "text": texts, "n_chars": [len(text) for text in texts]}, index=part.index)

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
