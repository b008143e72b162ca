"""Dirty landed lines: headers, reject reasons in order, and what stays valid."""

from __future__ import annotations

from loanrisk.operators import cleaning

# Made-up loan lines for the test, each exercising one rule.
LINES = [
    ("loan_id,customer_id,loan_amount,interest_rate,loan_term,issue_date", None),
    ("", "too_few_fields"),
    ("1,c1", "too_few_fields"),
    ("2,c1,100,5,12", "too_few_fields"),
    ("3,c1,abc,5,12,2024-01-01", "bad_amount"),
    ("4,c1,nan,5,12,2024-01-01", "bad_amount"),
    ("5,c1,inf,5,12,2024-01-01", "bad_amount"),
    ("6,c1,0,5,12,2024-01-01", "non_positive_amount"),
    ("7,c1,-100,5,12,2024-01-01", "non_positive_amount"),
    ("7b,c1,-0,5,12,2024-01-01", "non_positive_amount"),
    ("8,c1,100,x,12,2024-01-01", "bad_rate"),
    ("9,c1,100,nan,12,2024-01-01", "bad_rate"),
    ("10,c1,100,5,12.0,2024-01-01", "bad_term"),
    ("11,c1,100,5,0,2024-01-01", "zero_term"),
    ("12,c1,1e15,5,12,2024-01-01", "out_of_range"),
    ("12b,c1,0.0000001,5,12,2024-01-01", "out_of_range"),
    ("13,c1,100,5,12,", "valid"),
    ("14,c1,100,5,12,soon", "valid"),
    ("15,c1,100,5,12,2024-01-01,extra", "valid"),
    ('16,"c,2",100,5,12,2024-01-01', "valid"),
    ("17,,100,5,12,2024-01-01", "valid"),
    ("17,c3, 100 ,5,+12,2024-01-01", "valid"),
    ("18,c1,100,-3,-12,2024-01-01", "valid"),
]


def classified(spark):
    df = spark.createDataFrame(
        [("f.csv", i + 1, text) for i, (text, _) in enumerate(LINES)], "source_file string, line_no bigint, value string"
    )
    return {r.line_no: r for r in cleaning.classify_lines(df).collect()}


def test_reasons_in_order(spark):
    got = classified(spark)
    for i, (text, expected) in enumerate(LINES):
        row = got[i + 1]
        if expected is None:
            assert row.line_kind == "header", text
        elif expected == "valid":
            assert row.line_kind == "valid" and row.reject_reason is None, text
        else:
            assert row.line_kind == "rejected" and row.reject_reason == expected, text


def test_kept_values(spark):
    got = classified(spark)
    assert got[20].customer_id == "c,2"
    assert got[21].customer_id == ""
    assert got[22].loan_amount == 100.0 and got[22].loan_term == 12
    assert got[17].issue_date is None and got[18].issue_date is None
    assert got[23].interest_rate == -3.0 and got[23].loan_term == -12


def test_header_anywhere(spark):
    df = spark.createDataFrame(
        [("f", 1, "1,c,100,5,12,2024-01-01"), ("f", 2, "loan_id,x"), ("f", 3, '"loan_id",a')],
        "source_file string, line_no bigint, value string",
    )
    kinds = {r.line_no: r.line_kind for r in cleaning.classify_lines(df).collect()}
    assert kinds == {1: "valid", 2: "header", 3: "header"}


def test_records_null_customer(spark):
    df = spark.createDataFrame(
        [("1", None, 100.0, 5.0, 12, None), ("2", "c", float("nan"), 5.0, 12, None), ("3", "c", 100.0, 5.0, None, None)],
        "loan_id string, customer_id string, loan_amount double, interest_rate double, loan_term bigint, issue_date date",
    )
    c = cleaning.classify_records(df)
    valid = cleaning.valid_records(c).collect()
    rejected = {r.loan_id: r for r in cleaning.rejected_records(c).collect()}
    assert [(r.loan_id, r.customer_id) for r in valid] == [("1", "")]
    assert rejected["2"].reject_reason == "bad_amount" and rejected["3"].reject_reason == "bad_term"
