"""The score trained on outcomes, and what was known of customers when their loans were issued."""

from __future__ import annotations

import datetime as dt

import pytest
from loanrisk.operators import default_risk
from loanrisk.plans import outcomes

BOOK = "loan_id string, customer_id string, loan_amount double, interest_rate double, loan_term long, issue_date date"


def _day(text):
    return dt.date.fromisoformat(text)


def _by_loan(df, *columns):
    return {r["loan_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_one_customer_record_and_no_outcomes(spark):
    loans = [(str(i), "c", 5000.0, 3.0, 36, _day("2024-01-15"), None, None) for i in range(3)]
    none = default_risk.default_probabilities(spark.createDataFrame(loans, f"{BOOK}, status string, status_date date"))
    assert {(r["held_out"], r["default_probability"]) for r in none.collect()} == {(True, 0.5)}


def test_records_of_customers_are_found_once(spark):
    loans = [(str(i), "c", 5000.0, 3.0, 36, _day(f"2024-01-{i:02}"), "repaid", _day("2024-02-01")) for i in range(1, 9)]
    scored = default_risk.default_probabilities(spark.createDataFrame(loans, f"{BOOK}, status string, status_date date"))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
