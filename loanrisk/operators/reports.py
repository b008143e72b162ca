"""Reports over the customer table and over scored loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.exact import exact_sum, exact_total_sum


def risk_distribution(customers: DataFrame) -> DataFrame:
    """Customers per overall category and the mean of their total borrowing."""
    return customers.groupBy("overall_risk_category").agg(
        F.count(F.lit(1)).alias("count"),
        F.try_divide(exact_total_sum(F.col("total_loans")), F.count(F.lit(1))).alias("avg_loan_amount"),
    )


def sort_distribution(distribution: DataFrame) -> DataFrame:
    """Largest category first; equal counts by category name."""
    return distribution.orderBy(F.desc("count"), F.asc("overall_risk_category"))


def category_mix(scored: DataFrame) -> DataFrame:
    """Loans, principal and mean score per per-loan risk category."""
    return scored.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("loans"),
        exact_sum(F.col("loan_amount")).alias("principal"),
        F.avg("credit_risk_score").alias("avg_score"),
    )


def portfolio_totals(valid_scored: DataFrame) -> DataFrame:
    """One row: customers, valid loans, principal and total repayments."""
    return valid_scored.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("valid_loans"),
        F.coalesce(exact_sum(F.col("loan_amount")), F.lit(0.0)).alias("principal"),
        F.coalesce(exact_sum(F.col("total_repayment")), F.lit(0.0)).alias("repayments"),
    )


def largest_exposures(customers: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by total borrowing, with their share of all principal.

    The ranking is a distributed top-k (each task keeps its best ``top``
    rows); the portfolio total is a scalar subquery, so no row is joined to
    every other.
    """
    principal = customers.agg(exact_total_sum(F.col("total_loans"))).scalar()
    order = [F.desc("total_loans"), F.asc("customer_id")]
    best = customers.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "customer_id",
        "total_loans",
        F.try_divide(F.col("total_loans"), principal).alias("share_of_principal"),
        "avg_risk_score",
        "overall_risk_category",
    )


def combined_exposure(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Per customer id: valid loans and principal from landed lines, from typed records, and together."""
    tagged = landed.select("customer_id", "loan_amount", F.lit(True).alias("_landed")).unionByName(
        records.select("customer_id", "loan_amount", F.lit(False).alias("_landed"))
    )
    landed_row = F.col("_landed")
    return tagged.groupBy("customer_id").agg(
        F.count_if(landed_row).alias("landed_loans"),
        F.coalesce(exact_sum(F.when(landed_row, F.col("loan_amount"))), F.lit(0.0)).alias("landed_principal"),
        F.count_if(~landed_row).alias("record_loans"),
        F.coalesce(exact_sum(F.when(~landed_row, F.col("loan_amount"))), F.lit(0.0)).alias("record_principal"),
        exact_sum(F.col("loan_amount")).alias("total_principal"),
    )
