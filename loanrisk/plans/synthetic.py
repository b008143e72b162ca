"""Synthetic loan books from the risk profiles, and an end-to-end run on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schemas
from loanrisk.operators import cleaning, reports, synthetic
from loanrisk.plans.jobs import NAMESPACE, run_customer_table_job
from loanrisk.sinks import shared_work_dir
from loanrisk.sources import read_loan_lines, read_risk_profiles, read_text_lines


def generate_synthetic_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default synthetic book: 500 loans over customers 1001..1200, seed 42."""
    return synthetic.generate_loans(spark, read_risk_profiles(spark, tables_dir))


def assign_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of customers 1001..1200, seed 42."""
    return synthetic.assign_profiles(spark, read_risk_profiles(spark, tables_dir))


def read_loans_csv(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of loan CSV files read back with the fixed six-field schema, headers dropped."""
    lines = read_text_lines(spark, folder, root=folder)
    return cleaning.parse_lines(lines).where(~F.col("is_header")).select(*schemas.LOAN_FIELDS)


def write_synthetic_csv(
    spark: SparkSession,
    profiles: DataFrame,
    output_dir: str,
    n_loans: int = synthetic.DEFAULT_LOANS,
    customers: tuple[int, int] = synthetic.DEFAULT_CUSTOMERS,
    issue_dates: tuple[dt.date, dt.date] = synthetic.DEFAULT_ISSUE_DATES,
    seed: int = synthetic.DEFAULT_SEED,
) -> None:
    loans = synthetic.generate_loans(spark, profiles, n_loans, customers, issue_dates, seed)
    synthetic.write_loans_csv(loans, output_dir)


def synthetic_loans_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the default synthetic book as CSV files and return the folder read back."""
    output_dir = f"{shared_work_dir(spark)}/{NAMESPACE}/synthetic_loans_csv"
    write_synthetic_csv(spark, read_risk_profiles(spark, tables_dir), output_dir)
    return read_loans_csv(spark, output_dir)


def synthetic_portfolio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate a book as large as the landed lines, write it as CSV, run the deployed job, report.

    The book size follows the landed data (one synthetic loan per landed
    line) so the exercise grows with the input; customers are spread so
    that each has about five loans.
    """
    n_loans = read_loan_lines(spark, tables_dir).count()
    n_customers = max(1, n_loans // 5)
    root = f"{shared_work_dir(spark)}/{NAMESPACE}"
    csv_dir = f"{root}/synthetic_portfolio_csv"
    write_synthetic_csv(
        spark,
        read_risk_profiles(spark, tables_dir),
        csv_dir,
        n_loans=n_loans,
        customers=(1001, 1000 + n_customers),
    )
    table = f"{NAMESPACE}.synthetic_customer_loans"
    run_customer_table_job(
        spark, csv_dir, table, f"{NAMESPACE}.synthetic_rejects", input_format="text", location_root=shared_work_dir(spark)
    )
    return reports.sort_distribution(reports.risk_distribution(spark.table(table)))


def _uniform_sql(tag: str, key: str, seed: int = synthetic.DEFAULT_SEED) -> str:
    text = f"concat_ws(':', '{seed}', '{tag}', CAST({key} AS VARCHAR))"
    return f"(CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT) / 4503599627370496e0)"


_PROFILE_BOUNDS_CTE = """
prof AS (
  SELECT profile, min_loan, max_loan, min_interest, max_interest,
    coalesce(sum(probability) OVER (ORDER BY profile ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      / sum(probability) OVER () AS lo_c,
    CASE WHEN row_number() OVER (ORDER BY profile DESC) = 1 THEN 2e0
         ELSE sum(probability) OVER (ORDER BY profile ROWS UNBOUNDED PRECEDING) / sum(probability) OVER () END AS hi_c
  FROM risk_profiles)"""


def _customers_sql(lo: int, hi: int) -> str:
    u = _uniform_sql("profile", "c.id")
    return f"""WITH {_PROFILE_BOUNDS_CTE}
SELECT CAST(c.id AS VARCHAR) AS customer_id, p.profile
FROM range({lo}, {hi + 1}) c(id) JOIN prof p ON {u} >= p.lo_c AND {u} < p.hi_c"""


ASSIGN_CUSTOMER_PROFILES_SQL = _customers_sql(*synthetic.DEFAULT_CUSTOMERS)


def _loans_sql(n: int, lo: int, hi: int, start: dt.date, end: dt.date) -> str:
    days = (end - start).days
    terms = ", ".join(str(t) for t in synthetic.LOAN_TERMS)
    u_prof = _uniform_sql("profile", "l.customer")
    return f"""WITH {_PROFILE_BOUNDS_CTE},
l AS (
  SELECT id, {lo} + CAST(floor({_uniform_sql('customer', 'id')} * {hi - lo + 1}) AS BIGINT) AS customer
  FROM range(1, {n + 1}) t(id))
SELECT CAST(l.id AS VARCHAR) AS loan_id, CAST(l.customer AS VARCHAR) AS customer_id,
  CASE WHEN {_uniform_sql('negative', 'l.id')} < {synthetic.NEGATIVE_AMOUNT_SHARE}e0
       THEN -round(p.min_loan + {_uniform_sql('amount', 'l.id')} * (p.max_loan - p.min_loan), 2)
       ELSE round(p.min_loan + {_uniform_sql('amount', 'l.id')} * (p.max_loan - p.min_loan), 2) END AS loan_amount,
  round(p.min_interest + {_uniform_sql('rate', 'l.id')} * (p.max_interest - p.min_interest), 2) AS interest_rate,
  CAST([{terms}][CAST(floor({_uniform_sql('term', 'l.id')} * {len(synthetic.LOAN_TERMS)}) AS BIGINT) + 1] AS BIGINT)
    AS loan_term,
  CAST(DATE '{start.isoformat()}' + CAST(floor({_uniform_sql('date', 'l.id')} * {days + 1}) AS INTEGER) AS DATE)
    AS issue_date
FROM l JOIN prof p ON {u_prof} >= p.lo_c AND {u_prof} < p.hi_c"""


GENERATE_SYNTHETIC_LOANS_SQL = _loans_sql(
    synthetic.DEFAULT_LOANS, *synthetic.DEFAULT_CUSTOMERS, *synthetic.DEFAULT_ISSUE_DATES
)
SYNTHETIC_LOANS_TO_CSV_SQL = GENERATE_SYNTHETIC_LOANS_SQL
