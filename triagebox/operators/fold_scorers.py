"""Learned scorers for the whole backlog, rated issues included.

The words of an issue are turned into features once for all three scores.

The rated issues are dealt into folds by their key, and each fold gets scorers that learned from the other folds only. So a
rated issue is never scored by a model that knows its rating.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagebox.functions.numbers import parse_number
from triagebox.operators.scorers import feature_stages, ridge, with_words
from triagebox.session import side_by_side

FOLDS = 4
STEPS = 10
SCORES = ("C", "S", "V")
UNKNOWN = 0.5  # the score where nobody has rated anything


def fold_of(key: str, folds: int = FOLDS) -> Column:
    """The fold of an issue key; issues without a key share one."""
    return F.pmod(F.xxhash64(F.coalesce(key, F.lit(""))), F.lit(folds)).cast("int")


def rating(score: str) -> Column:
    """A rating that teaches: a number from 0 to 1, else NULL."""
    value = parse_number(F.col(score))
    return F.when(value.between(0, 1), value)


def learn_scores(rated: DataFrame) -> PipelineModel:
    """One model that turns text into features and these into every score that anyone has rated."""
    rated = with_words(rated).select("_words", *(rating(s).alias(f"_{s}_rating") for s in SCORES))
    if rated.isEmpty():
        return PipelineModel([])
    features = Pipeline(stages=feature_stages()).fit(rated)
    described = features.transform(rated).select("_features", *(f"_{s}_rating" for s in SCORES)).cache()
    stages = [*features.stages]
    for score in SCORES:
        usable = described.where(F.col(f"_{score}_rating").isNotNull())
        if not usable.isEmpty():
            stages.append(ridge(f"_{score}_rating", f"_{score}", STEPS).fit(usable))
    described.unpersist()
    return PipelineModel(stages)


@dataclass(frozen=True)
class Scorers:
    """A model for each fold of the rated issues, which knows none of its ratings, and last one that knows them all.

    ``model`` gives a model by its number, so that only those in use are loaded.
    """

    model: Callable[[int], PipelineModel]
    folds: int = FOLDS

    def score_new(self, issues: DataFrame) -> DataFrame:
        """``issues`` (with text and class) and C, S, V from 0 to 1, never NULL."""
        return _scored(self.model(self.folds), issues)

    def score_rated(self, rated: DataFrame) -> DataFrame:
        """As ``score_new``, each rated issue (with req_id) judged by the model of its fold."""
        models = side_by_side(self.model, range(self.folds))
        return reduce(DataFrame.union, (_scored(model, rated.where(fold_of("req_id", self.folds) == fold)) for fold, model in enumerate(models)))


def learn_scorers(rated: DataFrame, folds: int = FOLDS) -> list[PipelineModel]:
    """The models of ``Scorers``, in order."""
    return side_by_side(lambda number: learn_scores(rated.where(fold_of("req_id", folds) != number)), range(folds + 1))


def _scored(model: PipelineModel, issues: DataFrame) -> DataFrame:
    scored = model.transform(with_words(issues))
    value = {s: F.least(F.greatest(f"_{s}", F.lit(0.0)), F.lit(1.0)) if f"_{s}" in scored.columns else F.lit(UNKNOWN) for s in SCORES}
    return scored.select(*issues.columns, *(v.alias(s) for s, v in value.items()))
