"""Monitoring reports over landed lines and the landing manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.numbers import WHITE_SPACE
from loanrisk.operators import cleaning, identity, monitoring
from loanrisk.plans.lines import classified_lines
from loanrisk.plans.oracle_sql import money_sum_sql, sql_literal, with_lines
from loanrisk.sources import read_landing_files


def landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file: manifest entry, header/valid/rejected line counts, valid principal."""
    return monitoring.landing_quality(classified_lines(spark, tables_dir), read_landing_files(spark, tables_dir))


LANDING_QUALITY_REPORT_SQL = with_lines() + """
SELECT m.source_file, m.producer, m.business_date, m.arrived_at AT TIME ZONE 'UTC' AS arrived_at,
  CAST(coalesce(c.total_lines, 0) AS BIGINT) AS total_lines,
  CAST(coalesce(c.header_lines, 0) AS BIGINT) AS header_lines,
  CAST(coalesce(c.valid_lines, 0) AS BIGINT) AS valid_lines,
  CAST(coalesce(c.rejected_lines, 0) AS BIGINT) AS rejected_lines,
  coalesce(c.valid_amount, 0e0) AS valid_amount
FROM landing_files m LEFT JOIN (
  SELECT source_file, count(*) AS total_lines, count_if(line_kind = 'header') AS header_lines,
    count_if(line_kind = 'valid') AS valid_lines, count_if(line_kind = 'rejected') AS rejected_lines,
    """ + money_sum_sql("CASE WHEN line_kind = 'valid' THEN loan_amount END") + """ AS valid_amount
  FROM classified GROUP BY source_file) c USING (source_file)"""


def reject_rate_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer: data lines, rejected lines, reject share and leading reason."""
    return monitoring.reject_rate_by_producer(
        classified_lines(spark, tables_dir), read_landing_files(spark, tables_dir)
    )


REJECT_RATE_BY_PRODUCER_SQL = with_lines() + """,
per_reason AS (
  SELECT m.producer, c.reject_reason, count(*) AS lines
  FROM classified c JOIN landing_files m USING (source_file)
  WHERE c.line_kind <> 'header' GROUP BY 1, 2),
top AS (
  SELECT producer, reject_reason AS top_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY producer ORDER BY lines DESC, reject_reason) AS rn
    FROM per_reason WHERE reject_reason IS NOT NULL) WHERE rn = 1),
totals AS (
  SELECT producer, sum(lines) AS data_lines,
    coalesce(sum(CASE WHEN reject_reason IS NOT NULL THEN lines END), 0) AS rejected_lines
  FROM per_reason GROUP BY producer)
SELECT p.producer, CAST(coalesce(t.data_lines, 0) AS BIGINT) AS data_lines,
  CAST(coalesce(t.rejected_lines, 0) AS BIGINT) AS rejected_lines,
  CASE WHEN coalesce(t.data_lines, 0) > 0 THEN t.rejected_lines / t.data_lines ELSE 0e0 END AS reject_share,
  top.top_reason
FROM (SELECT DISTINCT producer FROM landing_files) p
LEFT JOIN totals t USING (producer) LEFT JOIN top USING (producer)"""


def daily_landing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date: listed files, valid loans, principal and loans issued over 30 days earlier."""
    valid = cleaning.valid_lines(classified_lines(spark, tables_dir))
    return monitoring.daily_volume(valid, read_landing_files(spark, tables_dir))


DAILY_LANDING_VOLUME_SQL = with_lines() + """
SELECT f.business_date, CAST(f.files AS BIGINT) AS files,
  CAST(coalesce(v.valid_loans, 0) AS BIGINT) AS valid_loans, coalesce(v.principal, 0e0) AS principal,
  CAST(coalesce(v.late_loans, 0) AS BIGINT) AS late_loans
FROM (SELECT business_date, count(*) AS files FROM landing_files GROUP BY 1) f
LEFT JOIN (
  SELECT m.business_date, count(*) AS valid_loans, """ + money_sum_sql("loan_amount") + """ AS principal,
    count_if(issue_date < m.business_date - INTERVAL 30 DAY) AS late_loans
  FROM valid JOIN landing_files m USING (source_file) GROUP BY 1) v USING (business_date)"""


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical data lines delivered more than once, with copies, files and first file."""
    return monitoring.redelivered_lines(classified_lines(spark, tables_dir))


REDELIVERED_LINES_SQL = with_lines() + f"""
SELECT value, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
  min(source_file) AS first_file
FROM classified WHERE NOT is_header AND NOT regexp_matches(value, {sql_literal("^" + WHITE_SPACE + "*$")})
GROUP BY value HAVING count(*) >= 2"""


def duplicate_loan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan ids on two or more valid lines, and whether the copies agree."""
    classified = classified_lines(spark, tables_dir)
    valid = classified.where(F.col("line_kind") == cleaning.VALID)
    return monitoring.duplicate_loan_ids(valid)


DUPLICATE_LOAN_IDS_SQL = with_lines() + """
SELECT loan_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM classified WHERE line_kind = 'valid' GROUP BY loan_id HAVING count(*) >= 2"""


def customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrowers whose valid loans use several spellings of one normalised customer id."""
    valid = cleaning.valid_lines(classified_lines(spark, tables_dir))
    return identity.id_variants(valid)
