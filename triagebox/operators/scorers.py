"""Readiness scorers learned from issues that people have rated.

Each scorer is a ridge regression on the words of an issue's text and its class. Where several people
rated an issue, every rating teaches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagebox.functions.numbers import parse_number

WORD_BUCKETS = 1 << 14
RIDGE = 0.0005


def feature_stages() -> list:
    """From ``_words`` to ``_features``: weighted hashed words, each text of length 1."""
    return [
        RegexTokenizer(inputCol="_words", outputCol="_tokens", pattern=r"\W+"),
        HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=WORD_BUCKETS, binary=True),
        IDF(inputCol="_counts", outputCol="_weights", minDocFreq=3),
        Normalizer(inputCol="_weights", outputCol="_features"),
    ]


def ridge(rating: str, score: str, steps: int = 100) -> LinearRegression:
    return LinearRegression(
        featuresCol="_features", labelCol=rating, predictionCol=score, regParam=RIDGE, standardization=False, solver="l-bfgs", maxIter=steps
    )


def with_words(issues: DataFrame) -> DataFrame:
    """The issues with ``_words``: their text and their class as one more word."""
    kind = F.concat(F.lit(" class_"), F.regexp_replace(F.coalesce("class", F.lit("Unknown")), r"\W", ""))
    return issues.withColumn("_words", F.concat(F.coalesce("text", F.lit("")), kind))


def learn_scorer(rated: DataFrame, score: str) -> PipelineModel | None:
    """A model of ``score`` from rated issues (text, class and the score as text).

    Ratings that are no number from 0 to 1 teach nothing; None if none is left.
    """
    rating = parse_number(F.col(score))
    usable = with_words(rated).select("_words", rating.alias("_rating")).where("_rating BETWEEN 0 AND 1")
    if usable.isEmpty():
        return None
    return Pipeline(stages=[*feature_stages(), ridge("_rating", "_score")]).fit(usable)


def apply_scorer(model: PipelineModel | None, issues: DataFrame, name: str) -> DataFrame:
    """line_no, req_id, system, class and the score from 0 to 1 as ``name``; NULL without a model."""
    kept = ["line_no", "req_id", "system", "class"]
    if model is None:
        return issues.select(*kept, F.lit(None).cast("double").alias(name))
    scored = model.transform(with_words(issues.select(*kept, "text")))
    return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")).alias(name))
