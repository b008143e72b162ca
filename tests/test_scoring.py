"""Scoring boundaries for both models and the exact per-customer roll-up."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanrisk.functions.exact import floor_quotient
from loanrisk.functions.scoring import FLAT, TIERED
from loanrisk.operators import portfolio
from loanrisk.operators.scoring import score_loans

# Made-up loans for the test, on and around the model edges:
# customer, amount, rate, term, repayment, tiered score, tiered category, flat score
CASES = [
    ("A", 1000.0, 3.0, 120, 1300.0, 773, "Low Risk", 619),
    ("B", 12000.0, 6.0, 36, 14160.0, 714, "Medium Risk", 546),
    ("B", 12000.0, 6.01, 36, 14163.6, 633, "High Risk", 545),
    ("C", 20000.0, 10.0, 60, 30000.0, 590, "High Risk", 510),
    ("C", 20000.0, 10.01, 60, 30010.0, 489, "High Risk", 510),
    ("D", 200000.0, 15.0, 120, 500000.0, 430, "High Risk", 450),
    ("E", 12000.0, 4.0, 72, 14880.0, 750, "Low Risk", 584),
    ("F", 2000.0, 6.25, 78, 2812.5, 650, "Medium Risk", 574),
    ("G", 1000.0, -30.0, 12, 700.0, 850, "Low Risk", 850),
    ("H", 1000.0, 12.0, -1200, -11000.0, 300, "High Risk", 300),
    ("I", 1398.13, 4.1, 60, 1684.74665, 750, "Low Risk", 587),
]


@pytest.fixture(scope="module")
def loans(spark):
    return spark.createDataFrame(
        [(str(i), c, a, r, n) for i, (c, a, r, n, *_) in enumerate(CASES)],
        "loan_id string, customer_id string, loan_amount double, interest_rate double, loan_term bigint",
    )


def test_tiered_and_flat(loans):
    tiered = {r.loan_id: r for r in score_loans(loans, TIERED).collect()}
    flat = {r.loan_id: r for r in score_loans(loans, FLAT).collect()}
    for i, (_, _, _, n, repay, t_score, t_cat, f_score) in enumerate(CASES):
        row = tiered[str(i)]
        assert row.total_repayment == pytest.approx(repay, rel=1e-12)
        assert row.monthly_payment == pytest.approx(repay / n, rel=1e-12)
        assert (row.credit_risk_score, row.risk_category) == (t_score, t_cat), CASES[i]
        assert flat[str(i)].credit_risk_score == f_score, CASES[i]
    assert tiered["1"].dti_ratio == pytest.approx(3.2777777777, rel=1e-9)


def test_customer_rollup(loans):
    customers = {r.customer_id: r for r in portfolio.customer_summary(score_loans(loans, TIERED)).collect()}
    b, c, i = customers["B"], customers["C"], customers["I"]
    assert (b.total_loans, b.avg_risk_score, b.overall_risk_category) == (24000.0, 673, "Medium Risk")
    assert (b.low_risk_loans, b.medium_risk_loans, b.high_risk_loans) == (0, 1, 1)
    assert (c.total_loans, c.avg_risk_score, c.high_risk_loans) == (40000.0, 539, 2)
    assert (i.avg_risk_score, i.overall_risk_category, i.low_risk_loans) == (750, "Low Risk", 1)
    assert b.loan_to_value_ratio == pytest.approx(0.8)
    assert b.debt_service_ratio == pytest.approx((14160 / 36 + 14163.6 / 36) * 12 / 24000)
    assert len({r.processing_timestamp for r in customers.values()}) == 1


def test_small_sums_are_divided_as_whole_numbers(spark):
    top = 2**63 - 1
    pairs = [(0, 1), (7, 2), (top, 3), (top, top), (top + 1, 3), (10**30 - 1, 10**27), (5, top + 1), (-7, 2), (5, 0), (None, 2)]
    sums = spark.createDataFrame(
        [(i, a if a is None else Decimal(a), Decimal(b)) for i, (a, b) in enumerate(pairs)], "id int, a decimal(38,0), b decimal(38,0)"
    )
    found = sums.select("id", floor_quotient(F.col("a"), F.col("b")).alias("q"))
    assert [r.q for r in found.orderBy("id").collect()] == [None if a is None else a // b if b else 0 for a, b in pairs]
    assert " div " in found._jdf.queryExecution().optimizedPlan().toString()
