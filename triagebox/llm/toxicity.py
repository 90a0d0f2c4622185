"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

Insults are known from a short list and learned as word beginnings from labelled documents, so
other languages and new coinages count too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from triagebox.llm.common import id_remainder, saved
from triagebox.sources.tables import read_table

TRAINING_ROWS = 20_000  # most labelled documents to learn from, chosen by a hash of their id
STEM_BYTES = 6
LEAST_STEM_BYTES = 4
TREES = 15
DEPTH = 3
THRESHOLD = 0.7
NEAR_WORDS = 5

# Insults in English, German, French and Spanish, without accents' variants.
INSULTS = """
asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak fuck fucking garbage idiot idiotic idiots
imbecile jerk losers loser lunatic moron morons moronic pathetic pig retard scum scumbag shit slut stupid trash ugly
vermin whore worthless
abschaum arschloch blödmann dummkopf hurensohn idioten miststück schlampe trottel versager wertlos widerlich
abruti connard connasse crétin débile imbécile minable ordure pourriture salaud salope
basura cabrón escoria estúpido estúpida gilipollas idiota inútil mierda pendejo puta
""".split()
# Words that address the reader, in the same languages.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton vous votre tú ti tus usted ustedes vosotros".split()

LEXICON = frozenset(word.encode() for word in INSULTS)
ADDRESS = frozenset(word.encode() for word in SECOND_PERSON)
MARKS = b".,;:!?\"'()[]{}<>|*_-~#%&$/\\"
# Digits and signs that stand for letters in disguised words.
DISGUISE = bytes.maketrans(b"013457@$!|", b"oieastasii")
CAPITALS = np.arange(65, 91)
STRONG_MARKS = np.frombuffer(b"!?", np.uint8)
OTHER_MARKS = np.frombuffer(b"#$%&*|~@^", np.uint8)


def stems(words: list[bytes]) -> list[bytes]:
    return [word[:STEM_BYTES] for word in words]


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(None, MARKS).split()


def tone(text: str, learned: dict[bytes, float]) -> list[float]:
    """Densities of learned and of known insults, insults near words that address the reader,
    disguised insults, capitals and punctuation of a whole text."""
    words = words_of(text)
    if not words:
        return [0.0] * 9
    count, seen = len(words), np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    weights = [w for w in map(learned.get, stems(words)) if w]
    hits = [i for i, word in enumerate(words) if word in LEXICON]
    near = sum(not ADDRESS.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    odd = {word for word in text.lower().encode().split() if not word.isalpha()}
    uncovered = {word.strip(MARKS).translate(DISGUISE, b".,;:?\"'()*_-") for word in odd if word.strip(MARKS).translate(None, MARKS) not in LEXICON}
    disguised = len(uncovered & LEXICON)
    return [
        sum(weights) / count,
        sum(weights) / count**0.5,
        float(len(weights)),
        len(hits) / count,
        near / count,
        float(disguised),
        seen[CAPITALS].sum() / count,
        seen[STRONG_MARKS].sum() / count,
        seen[OTHER_MARKS].sum() / count,
    ]


def with_tone(docs: DataFrame, learned: dict[bytes, float]) -> DataFrame:
    """``docs`` with its text replaced by features."""
    others = [field for field in docs.schema if field.name != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [tone(text.as_py() or "", learned) for text in batch.column("text")]
            kept = [batch.column(field.name) for field in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(values, pa.list_(pa.float64()))], [*(f.name for f in others), "features"])

    return docs.mapInArrow(compute, StructType([*others, StructField("features", ArrayType(DoubleType()))]))


def learn_stems(sample: DataFrame) -> dict[bytes, float]:
    """Word beginnings that occur in far more toxic than other documents, with their log ratio.

    ``sample`` has columns text and label. A beginning counts once per document, is summed within
    each task first, and must stand out by several standard errors. The bounded sample bounds their number.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found[int(label)].update({b"", *stems(words_of(text or ""))})  # the empty one counts documents
        both = sorted(found[0].keys() | found[1].keys())
        yield pd.DataFrame({"stem": both, "toxic": [found[1][x] for x in both], "clean": [found[0][x] for x in both]})

    counts = sample.select("text", "label").mapInPandas(count, "stem binary, toxic long, clean long")
    counts = saved(counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    every = counts.where(F.length("stem") == 0).first()
    if not every:
        return {}
    weight = F.log((F.col("toxic") + 0.5) / (every["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (every["clean"] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = counts.where((F.length("stem") >= LEAST_STEM_BYTES) & (F.col("toxic") >= 3)).select("stem", weight.alias("w"), (weight / error).alias("z"))
    telling = telling.where("z > 4 OR z > 3 AND w > 3")
    return {bytes(row["stem"]): row["w"] for row in telling.collect()}


def raw_score() -> Column:
    return vector_to_array("probability")[1].alias("raw")


@dataclass(frozen=True)
class Classifier:
    stems: dict[bytes, float]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """row, score: every row of ``docs`` as a struct with the toxicity of its text."""
        rows = with_tone(docs.select(F.struct("*").alias("row"), "text"), self.stems)
        raw = self.trees.transform(rows.select("row", array_to_vector("features").alias("features"))).select("row", raw_score())
        return self.calibration.transform(raw).select("row", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Classifier | None:
    """Learn from ``labels`` (doc_id, toxic), or None if trees or calibration lack one of the labels.

    Half of the labelled rows give the lexicon, three tenths the trees and two tenths the
    calibration. Rows with missing or other labels teach nothing.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(training_rows)  # few enough to broadcast
    part = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    sample = docs.select("doc_id", "text").join(F.broadcast(known.withColumn("part", part)), "doc_id")
    stems = learn_stems(sample.where("part < 5"))
    sample = saved(with_tone(sample.where("part >= 5"), stems))
    sample = sample.select(array_to_vector("features").alias("features"), "label", "part").coalesce(1)
    if sample.select("label", F.col("part") < 8).distinct().count() < 4:
        return None
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(sample.where("part < 8"))
    calibration = IsotonicRegression(featuresCol="raw").fit(trees.transform(sample.where("part >= 8")).select(raw_score(), "label"))
    return Classifier(stems, trees, calibration)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of ``docs``.

    ``labels`` (doc_id, toxic) are learned where ``held_out``, a condition on doc_id, is false.
    Missing and blank texts are scored by their all-zero features. Without enough labels to learn
    from every score is 0. Repeated rows are scored alike. An empty table gives an empty result.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    model = train(docs, labels.where(~held_out), training_rows)
    scored = model.score(docs).select("row.doc_id", "score") if model else docs.select("doc_id", F.lit(0.0).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of the corpus, learned from two thirds of its labelled documents."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_toxicity(docs, labels, id_remainder("doc_id", 3) == 1)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted to be toxic, each judged by its own text; all stay if there are
    too few labels to learn from."""
    model = train(docs, labels)
    return model.score(docs).where(F.col("score") < THRESHOLD).select("row.*") if model else docs
