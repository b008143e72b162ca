"""Very large totals, lines full of quotes and files that land long after their date."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from loanrisk.functions.csv_fields import csv_fields
from loanrisk.operators import reports
from loanrisk.streaming import current_customers, quarantine, run_landing_streams


def test_totals_beyond_any_single_amount(spark):
    rows = [("a", 1.2e13, 700, "Medium Risk"), ("b", 4e12, 700, "Medium Risk"), ("c", 5.0, 800, "Low Risk")]
    customers = spark.createDataFrame(rows, "customer_id string, total_loans double, avg_risk_score int, overall_risk_category string")
    means = {r["overall_risk_category"]: r["avg_loan_amount"] for r in reports.risk_distribution(customers).collect()}
    assert means == {"Medium Risk": 8e12, "Low Risk": 5.0}
    first = reports.largest_exposures(customers, 1).first()
    assert (first["customer_id"], first["share_of_principal"]) == ("a", 1.2e13 / (1.6e13 + 5))


def test_thousands_of_doubled_quotes(spark):
    quotes = '""' * 50_000
    lines = [f'a,"{quotes}",b', f'"{quotes}', f'x,"{quotes}"y,z']
    got = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, value string")
    got = {r["i"]: r["f"] for r in got.select("i", csv_fields(F.col("value")).alias("f")).collect()}
    one = '"' * 50_000
    assert got == {0: ["a", one, "b"], 1: [one], 2: ["x", one + "y", "z"]}


def test_streams_take_files_of_any_age(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    landing.mkdir()

    def land(name: str, customer: str, age_days: int) -> None:
        # Made up for the test: one loan and one line that is none.
        (landing / name).write_text(f"{name},{customer},1000,5,12,2024-01-01\nbroken {customer}\n")
        then = time.time() - 86_400 * age_days
        os.utime(landing / name, (then, then))

    land("new.csv", "1", 0)
    run_landing_streams(spark, str(landing), state)
    land("late.csv", "2", 365)
    run_landing_streams(spark, str(landing), state)
    assert {r["customer_id"] for r in current_customers(spark, state).collect()} == {"1", "2"}
    assert {r["value"] for r in quarantine(spark, state).collect()} == {"broken 1", "broken 2"}
