"""Per-loan repayment figures, credit score and risk category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions import scoring as S
from loanrisk.functions.scoring import TIERED, ScoringModel


def with_repayment_terms(loans: DataFrame) -> DataFrame:
    """Adds ``total_repayment``, ``monthly_payment`` and ``dti_ratio`` in double arithmetic."""
    a, r, n = F.col("loan_amount"), F.col("interest_rate"), F.col("loan_term")
    repayment = S.total_repayment(a, r, n)
    monthly = S.monthly_payment(repayment, n)
    return loans.select(
        "*",
        repayment.alias("total_repayment"),
        monthly.alias("monthly_payment"),
        S.dti_ratio(monthly, a).alias("dti_ratio"),
    )


def score_loans(loans: DataFrame, model: ScoringModel = TIERED) -> DataFrame:
    """Adds the repayment terms, ``credit_risk_score`` and ``risk_category`` under ``model``."""
    a, r, n = F.col("loan_amount"), F.col("interest_rate"), F.col("loan_term")
    score = model.score(a, r, n)
    with_terms = with_repayment_terms(loans)
    return with_terms.select(
        "*",
        score.alias("credit_risk_score"),
        model.category(score).alias("risk_category"),
    )
