"""The probability that a loan defaults, learned from how earlier loans turned out.

A logistic regression (Spark ML) on the loan's terms and on the customer's
record: defaults known on the issue date against those that the terms alone
would have let expect.  The latest fifth of the settled loans is held out; it
neither trains the model nor enters anyone's record.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.scoring import ScoringModel
from loanrisk.operators.book import DEFAULTED, REPAID, ranking_quality
from loanrisk.operators.history import totals_at_issue
from loanrisk.sinks import stored

# Extreme terms count as these, so that a few wrong rows cannot tilt the model.
RATE_RANGE, TERM_RANGE, LEAST_AMOUNT = (-20.0, 60.0), (1, 480), 1.0
# A customer's record starts as if it held so many expected and so many actual defaults.
RECORD_PRIOR = 2.0
STEPS = 1_000_000


@dataclass(frozen=True)
class DefaultModel:
    """Log-odds of a default: ``intercept`` plus the weighted features."""

    intercept: float
    weights: tuple[tuple[str, float], ...] = ()

    def probability(self) -> Column:
        odds = F.lit(self.intercept)
        for name, weight in self.weights:
            odds = odds + F.col(name) * F.lit(weight)
        return 1 / (1 + F.exp(-odds))


def with_outcomes(book: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Loans with their status and status_date, null without an outcome; an outcome belongs to the loan_id that spells it."""
    known = outcomes.select(F.col("loan_id").cast("string").alias("loan_id"), "status", "status_date")
    return book.join(known, "loan_id", "left")


def settled() -> Column:
    return F.col("issue_date").isNotNull() & F.coalesce(F.col("status").isin(DEFAULTED, REPAID), F.lit(False))


def held_out_from(loans: DataFrame, share: float = 0.2) -> date | None:
    """The earliest day from which at most ``share`` of the settled loans were issued; None without such loans."""
    days = loans.where(settled()).groupBy("issue_date").agg(F.count("*").alias("n"))
    # One row per calendar day.
    later, whole = Window.orderBy(F.desc("issue_date")), Window.partitionBy()
    from_day = days.select("issue_date", F.sum("n").over(later).alias("from_day"), F.sum("n").over(whole).alias("all"))
    last = from_day.where(F.col("from_day") > F.col("all") * share).agg(F.max("issue_date")).first()[0]
    return None if last is None else last + timedelta(days=1)


def with_terms(loans: DataFrame) -> DataFrame:
    """Adds the model's features of the terms: rate, logarithm of the amount, years to run."""
    return loans.select(
        "*",
        F.greatest(F.lit(RATE_RANGE[0]), F.least(F.lit(RATE_RANGE[1]), "interest_rate")).alias("rate"),
        F.log(F.greatest(F.lit(LEAST_AMOUNT), "loan_amount")).alias("log_amount"),
        (F.greatest(F.lit(TERM_RANGE[0]), F.least(F.lit(TERM_RANGE[1]), "loan_term")) / 12.0).alias("years"),
    )


def fit(training: DataFrame, features: tuple[str, ...]) -> DefaultModel:
    """Learn from settled loans; without both defaulted and repaid ones, the smoothed share of defaults."""
    bad = F.count_if(F.col("status") == DEFAULTED).alias("bad")
    n, defaults = training.agg(F.count("*"), bad).first()
    if defaults in (0, n):
        share = (defaults + 1) / (n + 2)
        return DefaultModel(math.log(share / (1 - share)))
    rows = training.select(*features, (F.col("status") == DEFAULTED).cast("double").alias("label"))
    learner = LogisticRegression(maxIter=50, regParam=1e-6, tol=1e-7)
    fitted = learner.fit(VectorAssembler(inputCols=list(features), outputCol="features").transform(rows))
    # Sums over tasks differ in their last digits from run to run; the rounded model does not.
    weights = tuple((f, round(float(w), 6)) for f, w in zip(features, fitted.coefficients, strict=True))
    return DefaultModel(round(float(fitted.intercept), 6), weights)


def default_probabilities(loans: DataFrame, held_out_share: float = 0.2) -> DataFrame:
    """Adds held_out and default_probability to loans with their outcomes (:func:`with_outcomes`).

    A customer's record at a loan's issue holds the outcomes of other loans that
    are dated before that day and not held out.  Outcomes without a date, or dated
    before their own loan began, stay out of the record.  A loan without an issue
    date is never held out and has no record.  ``loans`` is read several times, so
    pass a stored table.
    """
    first_day = held_out_from(loans, held_out_share)
    held_out = F.col("issue_date").isNotNull() if first_day is None else F.coalesce(F.col("issue_date") >= F.lit(first_day), F.lit(False))
    loans = with_terms(loans).withColumn("held_out", held_out)
    learnable = settled() & ~F.col("held_out")
    terms = ("rate", "log_amount", "years")
    by_terms = fit(loans.where(learnable), terms)

    known = loans.where(learnable & (F.col("status_date") >= F.col("issue_date")))
    changes = known.select(
        "customer_id",
        F.date_add("status_date", 1).alias("day"),
        (F.col("status") == DEFAULTED).cast("int").alias("defaults"),
        # A decimal, so that the sum is the same in any order.
        by_terms.probability().cast("decimal(10,9)").alias("expected"),
    )
    dated = totals_at_issue(loans.where("issue_date IS NOT NULL"), changes)
    record = F.log((F.col("defaults") + RECORD_PRIOR) / (F.col("expected").cast("double") + RECORD_PRIOR))
    undated = loans.where("issue_date IS NULL").withColumn("record", F.lit(0.0))
    # Training reads the loans many times; finding their records once is enough.
    loans = stored(dated.withColumn("record", record).drop("defaults", "expected").unionByName(undated), "loanrisk/records")
    model = fit(loans.where(learnable), (*terms, "record"))
    return loans.withColumn("default_probability", model.probability()).drop(*terms, "record")


def quality_report(scored: DataFrame, models: list[ScoringModel]) -> DataFrame:
    """How well the learned probability and each model's score rank the held-out settled loans.

    One row per model with loans, defaults and ranking_quality: the share of pairs
    of a defaulted and a repaid loan in which the defaulted one counts as riskier,
    ties as half.  Probabilities are compared in millionths.
    """
    risk = {"trained": F.round(F.col("default_probability") * STEPS).cast("long")}
    risk |= {m.name: -m.score(F.col("loan_amount"), F.col("interest_rate"), F.col("loan_term")) for m in models}
    scores = F.array(*[F.struct(F.lit(name).alias("model"), (-r).alias("score")) for name, r in risk.items()])
    tested = scored.where(settled() & F.col("held_out")).select((F.col("status") == DEFAULTED).alias("defaulted"), F.inline(scores))
    counts = tested.groupBy("model", "score").agg(F.count_if("defaulted").alias("bad"), F.count_if(~F.col("defaulted")).alias("good"))
    return ranking_quality(counts)


def calibration(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Held-out settled loans in equal groups by probability: mean probability beside the share that defaulted."""
    tested = scored.where(settled() & F.col("held_out"))
    step = F.round(F.col("default_probability") * STEPS).cast("long").alias("step")
    bad, p = F.count_if(F.col("status") == DEFAULTED).alias("defaults"), F.sum("default_probability").alias("p")
    steps = tested.groupBy(step).agg(F.count("*").alias("loans"), bad, p)
    # At most a million steps, however many loans.
    before = F.sum("loans").over(Window.orderBy("step")) - F.col("loans")
    group = F.floor(before * groups / F.sum("loans").over(Window.partitionBy())) + 1
    grouped = steps.withColumn("risk_group", group).groupBy("risk_group")
    shares = [(F.sum(c) / F.sum("loans")).alias(a) for c, a in (("p", "mean_probability"), ("defaults", "default_share"))]
    return grouped.agg(F.sum("loans").alias("loans"), *shares)
