"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over transformed statistics of the text, with its own covariance shrunk
towards a diagonal one. A document's score comes from the difference of the two log densities,
worked out from Mahalanobis distances by the classes' Cholesky factors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.llm.common import id_remainder, saved
from triagebox.sources.tables import read_table

SHRINKAGE = 0.05
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
DIGITS, CAPITALS = np.arange(48, 58), np.arange(65, 91)
SENTENCE_MARKS = np.frombuffer(b".,;:?'\"-()", np.uint8)
SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
STATISTICS = 12


def statistics(text: bytes) -> list[float]:
    """Length, word and line statistics of a whole UTF-8 text, on scales where they are near normal."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars, letters, count = len(text), max(1, seen[LETTERS].sum()), len(words)
    kinds = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    return [
        np.log1p(count),
        np.log((chars - count + 1) / count),
        np.log(len(kinds) / count),
        np.sqrt(max(kinds.values()) / count),
        np.sqrt(seen[CAPITALS].sum() / letters),
        np.sqrt(seen[DIGITS].sum() / chars),
        np.sqrt(seen[SENTENCE_MARKS].sum() / chars),
        np.sqrt(seen[SYMBOLS].sum() / chars),
        np.sqrt(seen[SYMBOLS].max() / count),
        np.log((len(lines) + 1) / (count + 1)),
        np.sqrt(1 - len(set(lines)) / max(1, len(lines))),
        np.sqrt(sum(len(word) for word, n in kinds.items() if n > 2) / chars),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, features for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics(text.as_py() or b"") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(compute, "doc_id long, features array<double>")


@dataclass(frozen=True)
class Gaussians:
    """Two classes over standardised features: ``root`` is the inverse Cholesky factor, ``base`` the
    log prior less half the log determinant."""

    center: np.ndarray
    scale: np.ndarray
    mean: tuple[np.ndarray, np.ndarray]
    root: tuple[np.ndarray, np.ndarray]
    base: tuple[float, float]

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.center) / self.scale
        low, high = (b - 0.5 * (((x - m) @ r.T) ** 2).sum(1) for m, r, b in zip(self.mean, self.root, self.base, strict=True))
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def class_moments(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each label the sum of outer products of (1, features), whatever the number of rows."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
        for batch in batches:
            for label, group in batch.groupby("label"):
                x = np.column_stack([np.ones(len(group)), np.stack(group["features"])])
                total[int(label)] += x.T @ x
        label, i, j = np.indices(total.shape).reshape(3, -1)
        yield pd.DataFrame({"label": label, "i": i, "j": j, "value": total.ravel()})

    cells = rows.select("label", "features").mapInPandas(sums, "label int, i int, j int, value double")
    out = {0: np.zeros((STATISTICS + 1,) * 2), 1: np.zeros((STATISTICS + 1,) * 2)}
    for label, i, j, value in cells.groupBy("label", "i", "j").agg(F.sum("value")).collect():
        out[label][i, j] = value
    return out


def fit(moments: dict[int, np.ndarray], shrinkage: float = SHRINKAGE) -> Gaussians | None:
    """The two class densities, or None unless both labels occur at least twice."""
    if min(m[0, 0] for m in moments.values()) < 2:
        return None
    every = moments[0] + moments[1]
    center = every[0, 1:] / every[0, 0]
    scale = np.sqrt(np.maximum(np.diag(every)[1:] / every[0, 0] - center**2, 1e-6))
    means, roots, bases = [], [], []
    for label in (0, 1):
        n, sums, products = moments[label][0, 0], moments[label][0, 1:], moments[label][1:, 1:]
        mean = sums / n
        covariance = (products / n - np.outer(mean, mean)) / np.outer(scale, scale)
        spread = np.diag(np.maximum(np.diag(covariance), 0) + np.trace(covariance) / STATISTICS) / 2
        covariance = (1 - shrinkage) * covariance + shrinkage * spread + 1e-4 * np.eye(STATISTICS)
        factor = np.linalg.cholesky(covariance)
        means.append((mean - center) / scale)
        roots.append(np.linalg.inv(factor))
        bases.append(float(np.log(n / every[0, 0]) - np.log(np.diag(factor)).sum()))
    return Gaussians(center, scale, tuple(means), tuple(roots), tuple(bases))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of ``docs``.

    ``labels`` (doc_id, quality) are learned where ``held_out`` is false. Missing and blank texts are
    scored by their all-zero statistics. Rows with missing or other labels teach nothing; without
    two examples of each label every score is 0.5. Repeated rows are scored alike. An empty table
    gives an empty result. Other columns are ignored.
    """
    rows = saved(with_statistics(docs).withColumn("held_out", held_out))
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = fit(class_moments(rows.where("NOT held_out").join(known, "doc_id")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = np.stack(batch.pop("features")) if len(batch) else np.zeros((0, STATISTICS))
            values = model.score(features) if model else np.full(len(batch), 0.5)
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), score=values, predicted=(values >= 0.5).astype("int32"))

    return rows.select("doc_id", "held_out", "features").mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the corpus, learned from two thirds of its labelled documents."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, labels, id_remainder("doc_id", 3) == 1)
