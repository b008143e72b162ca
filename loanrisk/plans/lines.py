"""Jobs and reports over landed loan lines (``loan_lines``).

The chain is ``read -> parse -> classify -> score -> roll up -> report``; every
step is a narrow projection or filter except the per-customer and per-report
aggregations, each one shuffle after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schemas
from loanrisk.functions.exact import exact_sum, floor_quotient, micro_units, weighted_score
from loanrisk.functions.scoring import FLAT, TIERED
from loanrisk.operators import cleaning, portfolio, reports
from loanrisk.operators.scoring import score_loans, with_repayment_terms
from loanrisk.plans.oracle_sql import (
    customers_cte,
    money_sum_sql,
    scored_cte,
    total_mean_sql,
    total_sum_sql,
    with_lines,
)
from loanrisk.sinks import shared_work_dir
from loanrisk.sources import read_loan_lines


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.classify_lines(read_loan_lines(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.valid_lines(classified_lines(spark, tables_dir))


def parse_loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-header line split into six positional fields and typed values."""
    return cleaning.parsed_loan_lines(read_loan_lines(spark, tables_dir))


PARSE_LOAN_LINES_SQL = with_lines() + """
SELECT source_file, line_no, n_fields, loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date
FROM parsed WHERE NOT is_header"""


def reject_loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-header line that cannot be scored, with the first reason that applies."""
    return cleaning.rejected_lines(classified_lines(spark, tables_dir))


REJECT_LOAN_LINES_SQL = with_lines() + """
SELECT source_file, line_no, value, reject_reason FROM classified WHERE line_kind = 'rejected'"""


def valid_loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed loans of all valid lines, nothing deduplicated."""
    return _valid(spark, tables_dir)


VALID_LOAN_LINES_SQL = with_lines() + "SELECT * FROM valid"


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per reason."""
    rejected = cleaning.rejected_lines(classified_lines(spark, tables_dir))
    return rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("lines"))


REJECT_REASON_COUNTS_SQL = with_lines() + """
SELECT reject_reason, CAST(count(*) AS BIGINT) AS lines FROM classified
WHERE line_kind = 'rejected' GROUP BY reject_reason"""


def line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines read, headers, valid and rejected."""
    return classified_lines(spark, tables_dir).agg(*cleaning.line_counts())


LINE_ACCOUNTING_SQL = with_lines() + """
SELECT CAST(count(*) AS BIGINT) AS total_lines,
  CAST(count_if(line_kind = 'header') AS BIGINT) AS header_lines,
  CAST(count_if(line_kind = 'valid') AS BIGINT) AS valid_lines,
  CAST(count_if(line_kind = 'rejected') AS BIGINT) AS rejected_lines
FROM classified"""


def loan_repayment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple-interest repayment, monthly payment and payment ratio per valid line."""
    return with_repayment_terms(_valid(spark, tables_dir)).select(
        "source_file", "line_no", "loan_id", "customer_id", *schemas.REPAYMENT_COLUMNS
    )


LOAN_REPAYMENT_TERMS_SQL = with_lines(scored_cte("scored", "valid", "tiered")) + """
SELECT source_file, line_no, loan_id, customer_id, total_repayment, monthly_payment, dti_ratio FROM scored"""


def scored_lines(spark: SparkSession, tables_dir: str, model=TIERED) -> DataFrame:
    return score_loans(_valid(spark, tables_dir), model)


def score_loans_tiered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-loan score and category under the tiered (deployed) model."""
    return scored_lines(spark, tables_dir, TIERED).select(*schemas.SCORED_LINE_COLUMNS)


SCORE_LOANS_TIERED_SQL = with_lines(scored_cte("scored", "valid", "tiered")) + "SELECT * FROM scored"


def score_loans_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-loan score and category under the original flat model."""
    return scored_lines(spark, tables_dir, FLAT).select(*schemas.SCORED_LINE_COLUMNS)


SCORE_LOANS_FLAT_SQL = with_lines(scored_cte("scored", "valid", "flat")) + "SELECT * FROM scored"


def _both_models(valid: DataFrame) -> DataFrame:
    """Both models' score and category on each valid loan, in one projection."""
    a, r, n = F.col("loan_amount"), F.col("interest_rate"), F.col("loan_term")
    tiered, flat = TIERED.score(a, r, n), FLAT.score(a, r, n)
    return valid.select(
        "*",
        tiered.alias("tiered_score"),
        TIERED.category(tiered).alias("tiered_category"),
        flat.alias("flat_score"),
        FLAT.category(flat).alias("flat_category"),
    )


def compare_scoring_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered and flat scores and categories side by side per valid loan."""
    both = _both_models(_valid(spark, tables_dir))
    return both.select(
        "source_file",
        "line_no",
        "loan_id",
        "customer_id",
        "tiered_score",
        "tiered_category",
        "flat_score",
        "flat_category",
        (F.col("tiered_score") - F.col("flat_score")).alias("score_change"),
    )


COMPARE_SCORING_MODELS_SQL = with_lines(
    scored_cte("t", "valid", "tiered"), scored_cte("fl", "valid", "flat")
) + """
SELECT t.source_file, t.line_no, t.loan_id, t.customer_id,
  t.credit_risk_score AS tiered_score, t.risk_category AS tiered_category,
  fl.credit_risk_score AS flat_score, fl.risk_category AS flat_category,
  t.credit_risk_score - fl.credit_risk_score AS score_change
FROM t JOIN fl USING (source_file, line_no)"""


def model_category_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid loans and principal per (tiered, flat) category pair."""
    both = _both_models(_valid(spark, tables_dir))
    return both.groupBy("tiered_category", "flat_category").agg(
        F.count(F.lit(1)).alias("loans"), exact_sum(F.col("loan_amount")).alias("principal")
    )


MODEL_CATEGORY_CROSSTAB_SQL = with_lines(
    scored_cte("t", "valid", "tiered"), scored_cte("fl", "valid", "flat")
) + """
SELECT t.risk_category AS tiered_category, fl.risk_category AS flat_category,
  CAST(count(*) AS BIGINT) AS loans, """ + money_sum_sql("t.loan_amount") + """ AS principal
FROM t JOIN fl USING (source_file, line_no) GROUP BY 1, 2"""


def loan_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans, principal and mean score per tiered per-loan category."""
    return reports.category_mix(scored_lines(spark, tables_dir, TIERED))


LOAN_CATEGORY_MIX_SQL = with_lines(scored_cte("scored", "valid", "tiered")) + """
SELECT risk_category, CAST(count(*) AS BIGINT) AS loans, """ + money_sum_sql("loan_amount") + """ AS principal,
  avg(credit_risk_score) AS avg_score
FROM scored GROUP BY risk_category"""


def customer_loans_tiered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer exposure and tiered risk summary: the customer table's content."""
    return portfolio.customer_summary(scored_lines(spark, tables_dir, TIERED), TIERED)


def customer_loans_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer summary with every loan scored by the flat model."""
    return portfolio.customer_summary(scored_lines(spark, tables_dir, FLAT), FLAT)


def risk_distribution_tiered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean total borrowing per overall category, tiered model."""
    return reports.risk_distribution(customer_loans_tiered(spark, tables_dir))


_DISTRIBUTION_BODY = f"""
SELECT overall_risk_category, CAST(count(*) AS BIGINT) AS count, {total_mean_sql("total_loans")} AS avg_loan_amount
FROM customers GROUP BY overall_risk_category"""

RISK_DISTRIBUTION_TIERED_SQL = (
    with_lines(scored_cte("scored", "valid", "tiered"), customers_cte("customers", "scored"))
    + _DISTRIBUTION_BODY
)


def risk_distribution_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published report: categories by customer count, largest first."""
    return reports.sort_distribution(risk_distribution_tiered(spark, tables_dir))


RISK_DISTRIBUTION_SORTED_SQL = RISK_DISTRIBUTION_TIERED_SQL + "\nORDER BY count DESC, overall_risk_category"


def risk_distribution_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean total borrowing per overall category, flat model."""
    return reports.risk_distribution(customer_loans_flat(spark, tables_dir))


RISK_DISTRIBUTION_FLAT_SQL = (
    with_lines(scored_cte("scored", "valid", "flat"), customers_cte("customers", "scored")) + _DISTRIBUTION_BODY
)


def customer_model_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's overall score and category under both models, in one aggregation."""
    both = _both_models(_valid(spark, tables_dir))
    w = micro_units(F.col("loan_amount"))
    sums = both.groupBy("customer_id").agg(
        F.sum(w).alias("sum_weight"),
        F.sum(weighted_score(w, F.col("tiered_score"))).alias("sum_tiered"),
        F.sum(weighted_score(w, F.col("flat_score"))).alias("sum_flat"),
    )
    tiered = floor_quotient(F.col("sum_tiered"), F.col("sum_weight"))
    flat = floor_quotient(F.col("sum_flat"), F.col("sum_weight"))
    return sums.select(
        "customer_id",
        tiered.alias("tiered_score"),
        TIERED.category(tiered).alias("tiered_category"),
        flat.alias("flat_score"),
        FLAT.category(flat).alias("flat_category"),
        (TIERED.category(tiered) != FLAT.category(flat)).alias("moved"),
    )


CUSTOMER_MODEL_SHIFT_SQL = with_lines(
    scored_cte("st", "valid", "tiered"),
    scored_cte("sf", "valid", "flat"),
    customers_cte("ct", "st"),
    customers_cte("cf", "sf"),
) + """
SELECT ct.customer_id, ct.avg_risk_score AS tiered_score, ct.overall_risk_category AS tiered_category,
  cf.avg_risk_score AS flat_score, cf.overall_risk_category AS flat_category,
  ct.overall_risk_category <> cf.overall_risk_category AS moved
FROM ct JOIN cf USING (customer_id)"""


def customers_near_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose weighted score is 649-651 or 749-751, with the exact mean."""
    return portfolio.near_threshold_customers(scored_lines(spark, tables_dir, TIERED), TIERED)


CUSTOMERS_NEAR_THRESHOLDS_SQL = with_lines(
    scored_cte("scored", "valid", "tiered"), customers_cte("customers", "scored")
) + """
SELECT customer_id, avg_risk_score, overall_risk_category, loans,
  CAST(sum_ws AS DOUBLE) / CAST(sum_w AS DOUBLE) AS exact_mean,
  CAST(CASE WHEN avg_risk_score < 700 THEN 650 ELSE 750 END AS BIGINT) AS edge
FROM customers WHERE avg_risk_score IN (649, 650, 651, 749, 750, 751)"""


def portfolio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: customers, valid loans, principal and total repayments."""
    return reports.portfolio_totals(with_repayment_terms(_valid(spark, tables_dir)))


PORTFOLIO_TOTALS_SQL = with_lines(scored_cte("scored", "valid", "tiered")) + """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS valid_loans,
  coalesce(""" + money_sum_sql("loan_amount") + """, 0e0) AS principal,
  coalesce(""" + money_sum_sql("total_repayment") + """, 0e0) AS repayments
FROM scored"""


def largest_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration report: the 20 customers with the largest total borrowing and their share.

    The customer table is materialised once in the shared checkpoint folder,
    so the ranking and the portfolio total do not parse the lines twice.
    """
    shared_work_dir(spark)
    customers = customer_loans_tiered(spark, tables_dir).checkpoint(eager=True)
    return reports.largest_exposures(customers, 20)


LARGEST_EXPOSURES_SQL = with_lines(
    scored_cte("scored", "valid", "tiered"), customers_cte("customers", "scored")
) + f"""
SELECT CAST(row_number() OVER (ORDER BY total_loans DESC, customer_id) AS BIGINT) AS rank,
  customer_id, total_loans,
  total_loans / (SELECT {total_sum_sql("total_loans")} FROM customers) AS share_of_principal,
  avg_risk_score, overall_risk_category
FROM customers ORDER BY total_loans DESC, customer_id LIMIT 20"""
