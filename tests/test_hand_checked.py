"""Reports over a few made-up loans whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanrisk.plans import lines, quality, records

LOW, MEDIUM, HIGH = "Low Risk", "Medium Risk", "High Risk"
LANDED = [
    ("a.csv", 1, "loan_id,customer_id,loan_amount,interest_rate,loan_term,issue_date"),
    ("a.csv", 2, "1,c1,10000,5,36,2024-01-01"),
    ("a.csv", 3, "2,c1,2000,1,60,2024-01-02"),
    ("a.csv", 4, "3,c2,20000,8,24,2024-01-03"),
    ("b.csv", 1, "3,c2,20000,8,24,2024-01-03"),
    ("b.csv", 2, "1,c3,4000,2,90,2024-02-01"),
    ("b.csv", 3, "4,c4,12000,3,36,2024-01-05"),
    ("b.csv", 4, "broken"),
]
DAY = dt.date(2024, 1, 1)
RECORDS = [
    ("9", "c1", 1000.0, 5.0, 12, DAY),
    ("9", "c1", 1000.0, 5.0, 12, DAY),
    ("8", "c9", 500.0, 5.0, 12, DAY),
    ("8", "c9", 600.0, 5.0, 12, DAY),
    ("7", None, -5.0, 5.0, 12, DAY),
    ("6", "c1", 100.0, 5.0, 0, DAY),
    ("5", "c1", 100.0, 5.0, None, DAY),
    ("4", "c1", 100.0, 5.0, None, None),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("loans")
    text, number, whole = pa.string(), pa.float64(), pa.int64()
    landed = {"source_file": text, "line_no": whole, "value": text}
    typed = {"loan_id": text, "customer_id": text, "loan_amount": number, "interest_rate": number, "loan_term": whole, "issue_date": pa.date32()}
    for name, rows, columns in (("loan_lines", LANDED, landed), ("loan_records", RECORDS, typed)):
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), columns.values(), strict=True)]
        pq.write_table(pa.table(arrays, names=list(columns)), folder / f"{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_both_models_per_loan(spark, tables):
    # For the first loan: 780 + 36/3 - 10000/2000 - 5*12 and 600 + 36/2 - 10000/1000 - 5*10.
    columns = ["source_file", "line_no", "tiered_score", "tiered_category", "flat_score", "flat_category", "score_change"]
    assert rows(lines.compare_scoring_models(spark, tables), *columns) == [
        ("a.csv", 2, 727, MEDIUM, 558, HIGH, 169),
        ("a.csv", 3, 787, LOW, 618, HIGH, 169),
        ("a.csv", 4, 602, HIGH, 512, HIGH, 90),
        ("b.csv", 1, 602, HIGH, 512, HIGH, 90),
        ("b.csv", 2, 784, LOW, 621, HIGH, 163),
        ("b.csv", 3, 750, LOW, 576, HIGH, 174),
    ]
    assert rows(lines.model_category_crosstab(spark, tables), "tiered_category", "flat_category", "loans", "principal") == [
        (HIGH, HIGH, 2, 40000.0),
        (LOW, HIGH, 3, 18000.0),
        (MEDIUM, HIGH, 1, 10000.0),
    ]
    assert rows(lines.loan_category_mix(spark, tables), "risk_category", "loans", "principal", "avg_score") == [
        (HIGH, 2, 40000.0, 602.0),
        (LOW, 3, 18000.0, pytest.approx(2321 / 3)),
        (MEDIUM, 1, 10000.0, 727.0),
    ]


def test_customers(spark, tables):
    columns = ["customer_id", "tiered_score", "tiered_category", "flat_score", "flat_category", "moved"]
    assert rows(lines.customer_model_shift(spark, tables), *columns) == [
        ("c1", 737, MEDIUM, 568, HIGH, True),
        ("c2", 602, HIGH, 512, HIGH, False),
        ("c3", 784, LOW, 621, HIGH, True),
        ("c4", 750, LOW, 576, HIGH, True),
    ]
    columns = ["customer_id", "avg_risk_score", "overall_risk_category", "loans", "exact_mean", "edge"]
    assert rows(lines.customers_near_thresholds(spark, tables), *columns) == [("c4", 750, LOW, 1, 750.0, 750)]
    assert rows(lines.largest_exposures(spark, tables), "rank", "customer_id", "total_loans", "share_of_principal") == [
        (1, "c2", 40000.0, 40 / 68),
        (2, "c1", 12000.0, 12 / 68),
        (3, "c4", 12000.0, 12 / 68),
        (4, "c3", 4000.0, 4 / 68),
    ]
    columns = ["customer_id", "landed_loans", "landed_principal", "record_loans", "record_principal", "total_principal"]
    assert rows(records.combined_customer_exposure(spark, tables), *columns) == [
        ("c1", 2, 12000.0, 2, 2000.0, 14000.0),
        ("c2", 2, 40000.0, 0, 0.0, 40000.0),
        ("c3", 1, 4000.0, 0, 0.0, 4000.0),
        ("c4", 1, 12000.0, 0, 0.0, 12000.0),
        ("c9", 0, 0.0, 2, 1100.0, 1100.0),
    ]


def test_repeats_and_rejects(spark, tables):
    assert rows(quality.duplicate_loan_ids(spark, tables), "loan_id", "copies", "distinct_values", "files") == [("1", 2, 2, 2), ("3", 2, 1, 2)]
    assert rows(quality.redelivered_lines(spark, tables), "value", "copies", "files", "first_file") == [(LANDED[3][2], 2, 2, "a.csv")]
    assert rows(records.duplicate_loan_records(spark, tables), "loan_id", "copies", "distinct_rows", "conflicting") == [
        ("8", 2, 2, True),
        ("9", 2, 1, False),
    ]
    assert rows(records.record_reject_reason_counts(spark, tables), "reject_reason", "records") == [
        ("bad_term", 2),
        ("non_positive_amount", 1),
        ("zero_term", 1),
    ]
