"""Reports from sketches, against exact figures."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators.drift import load_start
from loanrisk.plans import monitoring
from loanrisk.plans.lines import valid_loan_lines
from loanrisk.sources import read_landing_files, read_loan_lines


@pytest.fixture(scope="module")
def landed(spark, medium):
    files = read_landing_files(spark, medium).withColumn("load", load_start(F.col("arrived_at")))
    return valid_loan_lines(spark, medium).join(files, "source_file").toPandas()


def _shares(values, at):
    return np.searchsorted(values, at, "right") / len(values)


def test_percentiles_and_drift_are_close(spark, medium, landed):
    rows = monitoring.portfolio_drift(spark, medium).collect()
    got = {(r["producer"], r["load_start"], r["measure"]): r for r in rows}
    assert len(got) == len(rows) == 5 * len(landed.groupby(["producer", "load"]))
    for measure in ("loan_amount", "interest_rate", "loan_term"):
        for producer, loans in landed.groupby("producer"):
            before = None
            for load, group in loans.groupby("load"):
                row, values = got[producer, load, measure], np.sort(group[measure].to_numpy(float))
                assert row["loans"] == len(values)
                for share, value in ((0.1, row["p10"]), (0.5, row["p50"]), (0.9, row["p90"])):
                    below = np.searchsorted(values, value, "left") / len(values)
                    assert below <= share + 0.01 and _shares(values, value) >= share - 0.01
                if before is None:
                    assert row["drift"] is None
                else:
                    at = np.union1d(values, before)
                    assert row["drift"] == pytest.approx(np.abs(_shares(values, at) - _shares(before, at)).max(), abs=0.02)
                before = values


def _check(rows, landed, files):
    dates, producers = sorted({f.business_date for f in files}), {f.producer for f in files}
    assert len(rows) == len(dates) * (len(producers) + 1)
    for r in rows:
        of = landed if r["producer"] is None else landed[landed["producer"] == r["producer"]]
        for name, days in (("borrowers_30_days", 30), ("borrowers_90_days", 90), ("borrowers_to_date", 100_000)):
            inside = (of["business_date"] <= r["business_date"]) & (of["business_date"] > r["business_date"] - dt.timedelta(days=days))
            exact = of[inside]["customer_id"].nunique()
            assert abs(r[name] - exact) <= max(1, 0.05 * exact)


def test_borrowers_equal_exact_counts(spark, small, medium, landed):
    _check(monitoring.active_borrowers(spark, medium).collect(), landed, read_landing_files(spark, medium).collect())


def test_each_file_is_counted_once_in_any_order(spark, tmp_path):
    # Made-up landed lines; the file of the earlier day arrives last, and a run stops before it counts.
    lines = [("b", 1, "1,x,100,5,12,2024-01-01"), ("b", 2, "1,x,100,5,12,2024-01-01"), ("a", 1, "2,y,100,5,12,2024-01-01"), ("c", 1, "broken")]
    lines = spark.createDataFrame(lines, "source_file string, line_no long, value string")
    days = [("a", "p", dt.date(2024, 1, 1)), ("b", "q", dt.date(2024, 1, 20)), ("c", "q", dt.date(2024, 2, 10))]
    files = spark.createDataFrame(days, "source_file string, producer string, business_date date")
    state = str(tmp_path / "state")
    assert monitoring.count_new_borrowers(spark, lines, files.where("source_file = 'b'"), state) == 1
    lines.limit(0).selectExpr("DATE'2024-01-01' AS business_date", "'p' AS producer", "CAST('' AS BINARY) AS sketch").write.parquet(
        f"{state}/{monitoring.BORROWERS}/run_id=1"
    )
    assert monitoring.count_new_borrowers(spark, lines, files, state) == 2
    assert monitoring.count_new_borrowers(spark, lines, files, state) == 0
    got = {(str(r[0]), r[1]): tuple(r)[2:] for r in monitoring.borrower_activity(spark, files, state).collect()}
    assert got == {
        ("2024-01-01", "p"): (1, 1, 1), ("2024-01-01", "q"): (0, 0, 0), ("2024-01-01", None): (1, 1, 1),
        ("2024-01-20", "p"): (1, 1, 1), ("2024-01-20", "q"): (1, 1, 1), ("2024-01-20", None): (2, 2, 2),
        ("2024-02-10", "p"): (0, 1, 1), ("2024-02-10", "q"): (1, 1, 1), ("2024-02-10", None): (1, 2, 2),
    }
