"""The submitted job, on a small file and on a published sample if there is one."""

from __future__ import annotations

import os
import shutil

import pytest

from loanrisk.__main__ import main
from loanrisk.plans import jobs


def test_job_takes_arguments(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made up for the test.
    (landing / "a.csv").write_text("loan_id,customer_id,loan_amount,interest_rate,loan_term,issue_date\n1,7,1000,5,12,2024-01-01\n2,7,-1,5,12,\n")
    arguments = ["--input", str(landing), "--output", "submitted.customers", "--location-root", str(tmp_path / "tables")]
    counts = main(arguments)
    assert (counts.total_lines, counts.header_lines, counts.valid_lines, counts.rejected_lines) == (3, 1, 1, 1)
    assert [r["customer_id"] for r in spark.table("submitted.customers").collect()] == ["7"]
    assert spark.table("submitted.customers_rejects").count() == 1


@pytest.mark.skipif("LOAN_SAMPLE_CSV" not in os.environ, reason="LOAN_SAMPLE_CSV names no sample file")
def test_published_report_of_the_sample(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copyfile(os.environ["LOAN_SAMPLE_CSV"], landing / "loans.csv")
    main(["--input", str(landing), "--output", "sample.customers", "--location-root", str(tmp_path / "tables")])
    report = [(r["overall_risk_category"], r["count"], r["avg_loan_amount"]) for r in jobs.risk_report(spark, "sample.customers").collect()]
    expected = [("High Risk", 103, 71562.56097087379), ("Medium Risk", 65, 29759.84676923077), ("Low Risk", 14, 21508.394285714287)]
    assert sorted(report) == [(c, n, pytest.approx(m)) for c, n, m in sorted(expected)]
