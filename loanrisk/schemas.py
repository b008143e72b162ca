"""Declared schemas and column orders of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

LOAN_FIELDS = ("loan_id", "customer_id", "loan_amount", "interest_rate", "loan_term", "issue_date")
CSV_HEADER = ",".join(LOAN_FIELDS)

LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

LOAN_OUTCOMES = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_date", T.DateType()),
    ]
)

LOANS = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("interest_rate", T.DoubleType()),
        T.StructField("loan_term", T.LongType()),
        T.StructField("issue_date", T.DateType()),
    ]
)

RISK_PROFILES = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("min_loan", T.DoubleType()),
        T.StructField("max_loan", T.DoubleType()),
        T.StructField("min_interest", T.DoubleType()),
        T.StructField("max_interest", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

PARSED_LINE_COLUMNS = ("source_file", "line_no", "n_fields") + LOAN_FIELDS
VALID_LINE_COLUMNS = ("source_file", "line_no") + LOAN_FIELDS
REJECT_LINE_COLUMNS = ("source_file", "line_no", "value", "reject_reason")
REPAYMENT_COLUMNS = ("total_repayment", "monthly_payment", "dti_ratio")
SCORE_COLUMNS = REPAYMENT_COLUMNS + ("credit_risk_score", "risk_category")
SCORED_LINE_COLUMNS = VALID_LINE_COLUMNS + SCORE_COLUMNS
SCORED_RECORD_COLUMNS = LOAN_FIELDS + SCORE_COLUMNS

CUSTOMER_LOANS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("total_loans", T.DoubleType()),
        T.StructField("total_repayments", T.DoubleType()),
        T.StructField("total_monthly_payment", T.DoubleType()),
        T.StructField("avg_risk_score", T.LongType()),
        T.StructField("overall_risk_category", T.StringType()),
        T.StructField("low_risk_loans", T.LongType()),
        T.StructField("medium_risk_loans", T.LongType()),
        T.StructField("high_risk_loans", T.LongType()),
        T.StructField("debt_service_ratio", T.DoubleType()),
        T.StructField("loan_to_value_ratio", T.DoubleType()),
        T.StructField("processing_timestamp", T.TimestampType()),
    ]
)
CUSTOMER_LOAN_COLUMNS = tuple(f.name for f in CUSTOMER_LOANS.fields)

RISK_DISTRIBUTION_COLUMNS = ("overall_risk_category", "count", "avg_loan_amount")


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``: ``name TYPE, ...``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
