"""Per-customer exposure and risk summaries.

One ``groupBy(customer_id).agg(...)``: Spark aggregates partially inside each
map task before the single shuffle, so a customer owning a large share of all
loans still sends one partial row per task.  The partial sums are mergeable,
which the incremental and streaming loaders rely on.

The customer key is the exact text: ``0123``, ``123``, ``123 `` and the empty
string are different customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk import schemas
from loanrisk.functions.exact import EXACT_MONEY, exact_partial_sum, exact_ratio, floor_quotient, micro_units, weighted_score
from loanrisk.functions.scoring import HIGH_RISK, LOW_RISK, MEDIUM_RISK, TIERED, ScoringModel

PARTIAL_SUMS = (
    "total_loans",
    "total_repayments",
    "total_monthly_payment",
    "sum_weight",
    "sum_weighted_score",
    "low_risk_loans",
    "medium_risk_loans",
    "high_risk_loans",
    "loans",
)


def partial_sum_columns() -> list[Column]:
    """Aggregates over scored loans that can be summed again to merge partials."""
    w = micro_units(F.col("loan_amount"))
    return [
        exact_partial_sum(F.col("loan_amount")).alias("total_loans"),
        exact_partial_sum(F.col("total_repayment")).alias("total_repayments"),
        exact_partial_sum(F.col("monthly_payment")).alias("total_monthly_payment"),
        F.sum(w).alias("sum_weight"),
        F.sum(weighted_score(w, F.col("credit_risk_score"))).alias("sum_weighted_score"),
        F.count_if(F.col("risk_category") == LOW_RISK).alias("low_risk_loans"),
        F.count_if(F.col("risk_category") == MEDIUM_RISK).alias("medium_risk_loans"),
        F.count_if(F.col("risk_category") == HIGH_RISK).alias("high_risk_loans"),
        F.count(F.lit(1)).alias("loans"),
    ]


def loan_sums(scored: DataFrame) -> DataFrame:
    """Every loan as sums of its own, to be added up together with earlier sums of its customer."""
    w = micro_units(F.col("loan_amount"))
    counts = {"low_risk_loans": LOW_RISK, "medium_risk_loans": MEDIUM_RISK, "high_risk_loans": HIGH_RISK}
    return scored.select(
        "customer_id",
        F.col("loan_amount").try_cast(EXACT_MONEY).alias("total_loans"),
        F.col("total_repayment").try_cast(EXACT_MONEY).alias("total_repayments"),
        F.col("monthly_payment").try_cast(EXACT_MONEY).alias("total_monthly_payment"),
        w.alias("sum_weight"),
        weighted_score(w, F.col("credit_risk_score")).alias("sum_weighted_score"),
        *[F.when(F.col("risk_category") == category, 1).otherwise(0).cast("bigint").alias(c) for c, category in counts.items()],
        F.lit(1).cast("bigint").alias("loans"),
    )


def customer_partials(scored: DataFrame) -> DataFrame:
    """Mergeable per-customer sums over scored loans."""
    return scored.groupBy("customer_id").agg(*partial_sum_columns())


def run_timestamp() -> Column:
    """The run time to the second; one value for every row of a query."""
    return F.date_trunc("second", F.current_timestamp())


def finish_summary(
    partials: DataFrame,
    model: ScoringModel = TIERED,
    processing_timestamp: Column | None = None,
) -> DataFrame:
    """The twelve customer-table columns from per-customer partial sums."""
    # Columns of their own, so that each is computed once however often it is used below.
    figures = partials.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in ("total_loans", "total_repayments", "total_monthly_payment")],
        floor_quotient(F.col("sum_weighted_score"), F.col("sum_weight")).alias("avg_risk_score"),
        "low_risk_loans",
        "medium_risk_loans",
        "high_risk_loans",
    )
    score, total, monthly = F.col("avg_risk_score"), F.col("total_loans"), F.col("total_monthly_payment")
    ts = processing_timestamp if processing_timestamp is not None else run_timestamp()
    return figures.select(
        "customer_id",
        "total_loans",
        "total_repayments",
        "total_monthly_payment",
        "avg_risk_score",
        model.category(score).alias("overall_risk_category"),
        F.col("low_risk_loans").cast("bigint").alias("low_risk_loans"),
        F.col("medium_risk_loans").cast("bigint").alias("medium_risk_loans"),
        F.col("high_risk_loans").cast("bigint").alias("high_risk_loans"),
        F.when(total > 0, F.try_divide(monthly * F.lit(12.0), total))
        .otherwise(F.lit(0.0))
        .alias("debt_service_ratio"),
        F.try_divide(total, total * F.lit(model.collateral_factor)).alias("loan_to_value_ratio"),
        ts.cast("timestamp").alias("processing_timestamp"),
    )


def customer_summary(
    scored: DataFrame,
    model: ScoringModel = TIERED,
    processing_timestamp: Column | None = None,
) -> DataFrame:
    """Per-customer table (twelve columns) over loans scored with ``model``."""
    return finish_summary(customer_partials(scored), model, processing_timestamp).select(
        *schemas.CUSTOMER_LOAN_COLUMNS
    )


def near_threshold_customers(scored: DataFrame, model: ScoringModel = TIERED, margin: int = 1) -> DataFrame:
    """Customers whose weighted score is within ``margin`` of a category edge."""
    partials = customer_partials(scored)
    score = floor_quotient(F.col("sum_weighted_score"), F.col("sum_weight"))
    edges = (model.medium_risk_from, model.low_risk_from)
    near = None
    for edge in edges:
        cond = F.abs(score - F.lit(edge)) <= F.lit(margin)
        near = cond if near is None else (near | cond)
    midpoint = (edges[0] + edges[1]) / 2
    return partials.select(
        "customer_id",
        score.alias("avg_risk_score"),
        model.category(score).alias("overall_risk_category"),
        F.col("loans").cast("bigint").alias("loans"),
        exact_ratio(F.col("sum_weighted_score"), F.col("sum_weight")).alias("exact_mean"),
        F.when(score < F.lit(midpoint), F.lit(edges[0])).otherwise(F.lit(edges[1])).cast("bigint").alias("edge"),
    ).where(near)
