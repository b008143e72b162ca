"""A trained credit-risk score to stand in for the hand-set formula.

The deployed tiered score is the teacher: a gradient-boosted regression tree
ensemble (Spark ML, fitted on the executors) learns the score from the loan's
own terms (principal, rate, term), to show that a model can take the formula's
place without moving scores.  What actually defaults is learned by
``default_risk``.  Loans are split into training and held-out sets by a hash of
their line key, so the split is reproducible and independent of partitioning,
and the held-out error measures how well the learned score reproduces the
formula on unseen loans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.scoring import TIERED, ScoringModel

FEATURES = ("loan_amount", "interest_rate", "loan_term")
HOLDOUT_PERCENT = 20


@dataclass(frozen=True)
class TrainingSettings:
    max_depth: int = 6
    max_iter: int = 40
    step_size: float = 0.2
    seed: int = 42
    holdout_percent: int = HOLDOUT_PERCENT
    buckets: int = 32


def holdout_flag(key: Column, percent: int = HOLDOUT_PERCENT) -> Column:
    """True for about ``percent``% of rows, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < F.lit(percent)


def with_label(scored: DataFrame, key: Column, settings: TrainingSettings) -> DataFrame:
    return scored.select(
        "*",
        F.col("credit_risk_score").cast("double").alias("label"),
        holdout_flag(key, settings.holdout_percent).alias("held_out"),
    )


def _bounds(quantiles: list[float]) -> list[float]:
    """Bucket bounds at the quantiles; a value that fills several of them gets a bucket of its own."""
    frequent = {a for a, b in pairwise(quantiles) if a == b}
    return [-math.inf, *sorted({*quantiles, *(math.nextafter(v, math.inf) for v in frequent)}), math.inf]


def fit(labelled: DataFrame, settings: TrainingSettings = TrainingSettings()) -> PipelineModel:
    """Fit the feature assembly and the boosted trees on the training rows.

    Trees only see which bucket a value falls in, and squared errors only need the number
    of rows and their mean label.  So all rows are summed up per combination of buckets
    once, and the trees are grown on these weighted sums, whose number does not depend on
    the number of loans.
    """
    buckets = [f"{f}_bucket" for f in FEATURES]
    train = labelled.where(~F.col("held_out")).select(*FEATURES, "label")
    shares = [i / settings.buckets for i in range(1, settings.buckets)]
    quantiles = train.approxQuantile(list(FEATURES), shares, 0.1 / settings.buckets)
    bucketizer = Bucketizer(
        splitsArray=[_bounds(q) for q in quantiles], inputCols=list(FEATURES), outputCols=buckets, handleInvalid="skip"
    )
    sums = bucketizer.transform(train).groupBy(*buckets).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("loans"))
    model = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="loans",
        predictionCol="raw_prediction",
        maxDepth=settings.max_depth,
        maxIter=settings.max_iter,
        maxBins=2 * settings.buckets,
        stepSize=settings.step_size,
        seed=settings.seed,
    )
    assembler = VectorAssembler(inputCols=buckets, outputCol="features")
    return PipelineModel([bucketizer, *Pipeline(stages=[assembler, model]).fit(sums).stages])


def learned_scores(
    fitted: PipelineModel, labelled: DataFrame, model: ScoringModel = TIERED
) -> DataFrame:
    """Adds ``learned_score`` (rounded, clamped to the score range) and ``learned_category``."""
    predicted = fitted.transform(labelled)
    score = F.least(
        F.greatest(F.round(F.col("raw_prediction")), F.lit(float(model.min_score))),
        F.lit(float(model.max_score)),
    ).cast("bigint")
    return predicted.drop("features", *[f"{f}_bucket" for f in FEATURES]).select(
        "*", score.alias("learned_score"), model.category(score).alias("learned_category")
    ).drop("raw_prediction")


def evaluation(predictions: DataFrame) -> DataFrame:
    """Held-out and training error of the learned score against its teacher, one row per set."""
    err = F.col("learned_score") - F.col("credit_risk_score")
    return predictions.groupBy("held_out").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg((F.col("learned_category") == F.col("risk_category")).cast("double")).alias("category_accuracy"),
    )


def save(fitted: PipelineModel, path: str) -> None:
    """Store the fitted pipeline (replacing an earlier one at ``path``) for scoring jobs."""
    fitted.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
