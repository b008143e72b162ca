"""Reports on how landed loans turned out, and the score trained on it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.scoring import FLAT, TIERED
from loanrisk.operators import book, default_risk
from loanrisk.operators.scoring import score_loans
from loanrisk.plans.book import BOOK_CTE, current_loan_book
from loanrisk.plans.oracle_sql import scored_cte, with_lines
from loanrisk.sinks import stored
from loanrisk.sources import read_loan_outcomes

log = logging.getLogger(__name__)


def default_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default curves by issue month and risk category, to see losses build up and compare cohorts."""
    return book.default_curves(score_loans(current_loan_book(spark, tables_dir), TIERED), read_loan_outcomes(spark, tables_dir))


DEFAULT_VINTAGES_SQL = with_lines(BOOK_CTE, scored_cte("scored", "book", "tiered")) + """, l AS (
  SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, risk_category, status,
    CASE WHEN status <> 'current' THEN datediff('month', issue_date, status_date) END AS settled
  FROM scored s JOIN loan_outcomes o ON s.loan_id = CAST(o.loan_id AS VARCHAR)
  WHERE issue_date IS NOT NULL AND (status = 'current' OR status IN ('defaulted', 'repaid') AND status_date >= issue_date)),
c AS (SELECT issue_month, risk_category, count(*) AS loans, unnest(range(coalesce(max(settled), 0) + 1)) AS months_on_book
  FROM l GROUP BY issue_month, risk_category)
SELECT c.issue_month, c.risk_category, months_on_book, any_value(c.loans) AS loans,
  count_if(settled IS NULL OR settled >= months_on_book) AS running,
  count_if(settled = months_on_book AND status = 'defaulted') AS defaults,
  count_if(settled = months_on_book AND status = 'repaid') AS repaid,
  count_if(settled <= months_on_book AND status = 'defaulted') / any_value(c.loans) AS default_share
FROM c JOIN l USING (issue_month, risk_category)
GROUP BY ALL"""


def _scored_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan book with outcomes and learned probabilities."""
    loans = default_risk.with_outcomes(current_loan_book(spark, tables_dir), read_loan_outcomes(spark, tables_dir))
    # Training reads the loans many times.
    columns = ["loan_id", "customer_id", "loan_amount", "interest_rate", "loan_term", "issue_date", "status", "status_date"]
    return default_risk.default_probabilities(stored(loans.select(*columns), "loanrisk/outcomes"))


def outcome_trained_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan's default probability, learned from outcomes, beside both hand-set scores.

    The ranking quality of all three on the held-out loans goes to the log.
    """
    loans = _scored_book(spark, tables_dir)
    for row in default_risk.quality_report(loans, [TIERED, FLAT]).collect():
        log.info("%s: ranking quality %s on %d held-out loans", row.model, row.ranking_quality, row.loans)
    terms = [F.col(c) for c in ("loan_amount", "interest_rate", "loan_term")]
    return loans.select(
        "loan_id",
        "customer_id",
        "issue_date",
        "status",
        "held_out",
        TIERED.score(*terms).alias("tiered_score"),
        FLAT.score(*terms).alias("flat_score"),
        "default_probability",
    )


def score_ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the trained probability and both hand-set scores rank held-out loans by risk."""
    return default_risk.quality_report(_scored_book(spark, tables_dir), [TIERED, FLAT])
