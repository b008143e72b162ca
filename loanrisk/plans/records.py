"""Jobs and reports over the typed loan extract (``loan_records``).

The extract needs no text parsing but passes the same validation as landed
lines; a NULL customer id becomes the empty string, as an empty CSV field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schemas
from loanrisk.functions.scoring import TIERED
from loanrisk.operators import cleaning, portfolio, reports
from loanrisk.operators.scoring import score_loans
from loanrisk.plans.lines import valid_loan_lines
from loanrisk.plans.oracle_sql import (
    CLASSIFIED_LINES_CTES,
    RECORDS_CTES,
    customers_cte,
    total_mean_sql,
    money_sum_sql,
    scored_cte,
    with_records,
)
from loanrisk.sources import read_loan_records


def classified_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.classify_records(read_loan_records(spark, tables_dir))


def valid_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records passing validation, values unchanged but a NULL customer id made empty."""
    return cleaning.valid_records(classified_records(spark, tables_dir))


VALID_LOAN_RECORDS_SQL = with_records() + "SELECT * FROM valid_records"


def reject_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing records, six columns unchanged, with the first reason that applies."""
    return cleaning.rejected_records(classified_records(spark, tables_dir))


REJECT_LOAN_RECORDS_SQL = with_records() + """
SELECT loan_id, raw_customer_id AS customer_id, loan_amount, interest_rate, loan_term, issue_date, reject_reason
FROM records WHERE reject_reason IS NOT NULL"""


def scored_records(spark: SparkSession, tables_dir: str, model=TIERED) -> DataFrame:
    return score_loans(valid_loan_records(spark, tables_dir), model)


def score_loan_records_tiered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered repayment figures, score and category per valid record."""
    return scored_records(spark, tables_dir).select(*schemas.SCORED_RECORD_COLUMNS)


SCORE_LOAN_RECORDS_TIERED_SQL = with_records(scored_cte("scored", "valid_records", "tiered")) + """
SELECT * FROM scored"""


def customer_loans_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer tiered summary over the valid typed records."""
    return portfolio.customer_summary(scored_records(spark, tables_dir), TIERED)


def risk_distribution_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean total borrowing per overall category, from the typed records."""
    return reports.risk_distribution(customer_loans_from_records(spark, tables_dir))


RISK_DISTRIBUTION_FROM_RECORDS_SQL = with_records(
    scored_cte("scored", "valid_records", "tiered"), customers_cte("customers", "scored")
) + f"""
SELECT overall_risk_category, CAST(count(*) AS BIGINT) AS count, {total_mean_sql("total_loans")} AS avg_loan_amount
FROM customers GROUP BY overall_risk_category"""


def duplicate_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan ids on several records: copies, distinct whole rows and whether they conflict.

    Whole rows are counted first (partial aggregation removes exact copies
    inside each task), then per loan id; a loan id on a large share of all
    rows still sends one partial row per task.  Grouping treats NULL as
    equal to NULL and NaN as equal to NaN.
    """
    records = read_loan_records(spark, tables_dir)
    distinct_rows = records.groupBy(*schemas.LOAN_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("loan_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("copies") >= 2).select(
        "loan_id",
        F.col("copies").cast("bigint").alias("copies"),
        "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


DUPLICATE_LOAN_RECORDS_SQL = """
SELECT loan_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date, count(*) AS n
      FROM loan_records GROUP BY ALL)
GROUP BY loan_id HAVING sum(n) >= 2"""


def record_reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected typed records per reason, for monitoring the second source system."""
    rejected = reject_loan_records(spark, tables_dir)
    return rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("records"))


RECORD_REJECT_REASON_COUNTS_SQL = with_records() + """
SELECT reject_reason, CAST(count(*) AS BIGINT) AS records FROM records
WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""


def combined_customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: valid loans and principal from landed lines, from typed records, and in total."""
    return reports.combined_exposure(valid_loan_lines(spark, tables_dir), valid_loan_records(spark, tables_dir))


COMBINED_CUSTOMER_EXPOSURE_SQL = (
    "WITH "
    + ",\n".join((CLASSIFIED_LINES_CTES, RECORDS_CTES))
    + f"""
, tagged AS (
  SELECT customer_id, loan_amount, true AS landed FROM valid
  UNION ALL SELECT customer_id, loan_amount, false AS landed FROM valid_records)
SELECT customer_id,
  CAST(count_if(landed) AS BIGINT) AS landed_loans,
  coalesce({money_sum_sql("CASE WHEN landed THEN loan_amount END")}, 0e0) AS landed_principal,
  CAST(count_if(NOT landed) AS BIGINT) AS record_loans,
  coalesce({money_sum_sql("CASE WHEN NOT landed THEN loan_amount END")}, 0e0) AS record_principal,
  {money_sum_sql("loan_amount")} AS total_principal
FROM tagged GROUP BY customer_id"""
)
