"""Seeded, layout-independent synthetic loan books drawn from risk profiles.

Every random draw is ``u(tag, id)``: the first 52 bits of
``md5("<seed>:<tag>:<id>")`` as a fraction in [0, 1).  A draw depends only
on the seed, what is drawn and the row or customer it is drawn for, never on
partitioning, so the same parameters give the same rows on any cluster, and
a customer's profile does not depend on the range it was drawn in.  Rows come
from ``spark.range``; there is no shuffle, only a lookup of the profile bounds
from the (size-checked) profile table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Loan terms offered, in months.
LOAN_TERMS = (12, 24, 36, 48, 60, 72, 84, 96, 120)
NEGATIVE_AMOUNT_SHARE = 0.02
DEFAULT_LOANS = 500
DEFAULT_CUSTOMERS = (1001, 1200)
DEFAULT_ISSUE_DATES = (dt.date(2022, 1, 1), dt.date(2025, 3, 1))
DEFAULT_SEED = 42
# A profile table beyond this many rows is refused: profiles are configuration.
MAX_PROFILES = 10_000

_TWO_POW_52 = float(1 << 52)


def uniform(seed: int, tag: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from the seed, a tag and a row or customer key."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(_TWO_POW_52)


def _profile_rows(profiles: DataFrame) -> list:
    rows = profiles.select("profile", "probability").orderBy("profile").limit(MAX_PROFILES + 1).collect()
    if not rows or len(rows) > MAX_PROFILES:
        raise ValueError(f"expected 1 to {MAX_PROFILES} risk profiles, got {len(rows)}")
    return rows


def profile_draw(profiles: DataFrame, seed: int, customer: Column) -> Column:
    """Profile name for ``customer``, drawn with the profile probabilities.

    The profiles (a small, size-checked configuration table) become one CASE
    expression over cumulative probabilities, evaluated inside the scan.
    """
    rows = _profile_rows(profiles)
    total = sum(r.probability for r in rows)
    u = uniform(seed, "profile", customer)
    expr = None
    cumulative = 0.0
    for r in rows[:-1]:
        cumulative += r.probability / total
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(r.profile)) if expr is None else expr.when(cond, F.lit(r.profile))
    last = F.lit(rows[-1].profile)
    return last if expr is None else expr.otherwise(last)


def assign_profiles(
    spark: SparkSession,
    profiles: DataFrame,
    customers: tuple[int, int] = DEFAULT_CUSTOMERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One row per customer number in ``lo..hi``: ``customer_id`` text and its profile."""
    lo, hi = customers
    ids = spark.range(lo, hi + 1)
    return ids.select(
        F.col("id").cast("string").alias("customer_id"),
        profile_draw(profiles, seed, F.col("id")).alias("profile"),
    )


def generate_loans(
    spark: SparkSession,
    profiles: DataFrame,
    n_loans: int = DEFAULT_LOANS,
    customers: tuple[int, int] = DEFAULT_CUSTOMERS,
    issue_dates: tuple[dt.date, dt.date] = DEFAULT_ISSUE_DATES,
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Loans ``1..n_loans`` with the six loan columns, drawn per the customer's profile."""
    lo, hi = customers
    start, end = issue_dates
    days = (end - start).days
    ids = spark.range(1, n_loans + 1, numPartitions=num_partitions)
    loan = F.col("id")
    customer = F.lit(lo) + F.floor(uniform(seed, "customer", loan) * F.lit(hi - lo + 1)).cast("bigint")
    drawn = ids.select(
        loan.alias("id"),
        customer.alias("customer"),
    ).withColumn("profile", profile_draw(profiles, seed, F.col("customer")))
    bounds = F.broadcast(profiles.select("profile", "min_loan", "max_loan", "min_interest", "max_interest"))
    with_bounds = drawn.join(bounds, "profile")
    amount = F.round(
        F.col("min_loan") + uniform(seed, "amount", loan) * (F.col("max_loan") - F.col("min_loan")), 2
    )
    amount = F.when(uniform(seed, "negative", loan) < F.lit(NEGATIVE_AMOUNT_SHARE), -amount).otherwise(amount)
    rate = F.round(
        F.col("min_interest") + uniform(seed, "rate", loan) * (F.col("max_interest") - F.col("min_interest")), 2
    )
    term_index = (F.floor(uniform(seed, "term", loan) * F.lit(len(LOAN_TERMS))) + 1).cast("int")
    term = F.element_at(F.array(*[F.lit(t) for t in LOAN_TERMS]), term_index).cast("bigint")
    day = F.floor(uniform(seed, "date", loan) * F.lit(days + 1)).cast("int")
    return with_bounds.select(
        loan.cast("string").alias("loan_id"),
        F.col("customer").cast("string").alias("customer_id"),
        amount.alias("loan_amount"),
        rate.alias("interest_rate"),
        term.alias("loan_term"),
        F.date_add(F.lit(start), day).alias("issue_date"),
    )


def to_csv_lines(loans: DataFrame) -> DataFrame:
    """Loans as CSV text columns: two-decimal amounts and rates, ISO dates."""
    return loans.select(
        "loan_id",
        "customer_id",
        F.format_string("%.2f", "loan_amount").alias("loan_amount"),
        F.format_string("%.2f", "interest_rate").alias("interest_rate"),
        F.col("loan_term").cast("string").alias("loan_term"),
        F.date_format("issue_date", "yyyy-MM-dd").alias("issue_date"),
    )


def write_loans_csv(loans: DataFrame, output_dir: str) -> None:
    """UTF-8 CSV files under ``output_dir`` (replaced), each starting with the header line."""
    to_csv_lines(loans).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(output_dir)
