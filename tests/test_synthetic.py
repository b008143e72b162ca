"""Synthetic loan books: layout independence, bounds and shares, CSV round trip."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from loanrisk.operators import synthetic
from loanrisk.plans import jobs, synthetic as plans
from loanrisk.sources import read_risk_profiles
from tests.conftest import rows_of


def test_layout_independent(spark, small):
    profiles = read_risk_profiles(spark, small)
    a = synthetic.generate_loans(spark, profiles, 3000, num_partitions=2)
    b = synthetic.generate_loans(spark, profiles, 3000, num_partitions=9)
    assert rows_of(a.collect()) == rows_of(b.collect())
    wide = synthetic.assign_profiles(spark, profiles, (1, 5000))
    narrow = synthetic.assign_profiles(spark, profiles, (1001, 1200))
    assert narrow.join(wide, ["customer_id", "profile"], "left_anti").count() == 0


def test_bounds_and_shares(spark, small):
    profiles = read_risk_profiles(spark, small)
    n = 200_000
    loans = synthetic.generate_loans(spark, profiles, n, customers=(1, 20_000))
    with_profile = loans.join(
        synthetic.assign_profiles(spark, profiles, (1, 20_000)), "customer_id"
    ).join(profiles, "profile")
    out_of_bounds = with_profile.where(
        (F.abs("loan_amount") < F.col("min_loan"))
        | (F.abs("loan_amount") > F.col("max_loan"))
        | (F.col("interest_rate") < F.col("min_interest"))
        | (F.col("interest_rate") > F.col("max_interest"))
        | (F.col("issue_date") < F.lit(dt.date(2022, 1, 1)))
        | (F.col("issue_date") > F.lit(dt.date(2025, 3, 1)))
    )
    assert out_of_bounds.count() == 0
    stats = loans.agg(
        F.avg((F.col("loan_amount") < 0).cast("double")).alias("neg"),
        F.count_distinct("loan_id").alias("ids"),
        F.min(F.col("loan_id").cast("bigint")).alias("lo"),
        F.max(F.col("loan_id").cast("bigint")).alias("hi"),
    ).first()
    assert abs(stats.neg - 0.02) < 4 * math.sqrt(0.02 * 0.98 / n)
    assert (stats.ids, stats.lo, stats.hi) == (n, 1, n)
    terms = {r.loan_term: r["count"] for r in loans.groupBy("loan_term").count().collect()}
    assert set(terms) == set(synthetic.LOAN_TERMS)
    assert all(abs(c / n - 1 / 9) < 4 * math.sqrt((1 / 9) * (8 / 9) / n) for c in terms.values())
    shares = synthetic.assign_profiles(spark, profiles, (1, 20_000)).groupBy("profile").count().collect()
    probability = {r.profile: r.probability for r in profiles.collect()}
    for r in shares:
        p = probability[r.profile]
        assert abs(r["count"] / 20_000 - p) <= 4 * math.sqrt(p * (1 - p) / 20_000)


def test_csv_round_trip_rejects_only_negatives(spark, small):
    profiles = read_risk_profiles(spark, small)
    folder = os.path.join(tempfile.mkdtemp(prefix="loanrisk-csv-"), "loans")
    plans.write_synthetic_csv(spark, profiles, folder, n_loans=2000)
    plans.write_synthetic_csv(spark, profiles, folder, n_loans=2000)
    generated = synthetic.generate_loans(spark, profiles, 2000)
    assert rows_of(plans.read_loans_csv(spark, folder).collect()) == rows_of(generated.collect())
    headers = [r.value for r in spark.read.text(folder).collect() if r.value.startswith("loan_id")]
    assert len(headers) == len([f for f in os.listdir(folder) if f.endswith(".csv")])
    suffix = uuid.uuid4().hex[:8]
    table, rejects = f"loanrisk_test.syn_{suffix}", f"loanrisk_test.syn_rej_{suffix}"
    jobs.run_customer_table_job(
        spark, folder, table, rejects, input_format="text", location_root=tempfile.mkdtemp(prefix="loanrisk-tables-")
    )
    rejected = spark.table(rejects)
    negatives = generated.where(F.col("loan_amount") < 0).count()
    assert rejected.count() == negatives
    assert {r.reject_reason for r in rejected.select("reject_reason").distinct().collect()} == {"non_positive_amount"}
