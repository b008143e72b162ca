"""Parse landed loan lines, drop headers and sort lines into valid and rejected.

A header is any line whose first CSV field is exactly ``loan_id``, wherever
it occurs.  Every other line is either valid or rejected with the first
reason that applies, in this order:

``too_few_fields``       fewer than six fields
``bad_amount``           amount missing, not a number, NaN or infinite
``non_positive_amount``  amount at most 0 (``-0`` included)
``bad_rate``             rate missing, not a number, NaN or infinite
``bad_term``             term missing or not an integer (``12.0`` included)
``zero_term``            term 0
``out_of_range``         amount below 1e-6, or amount or total repayment of
                         magnitude 9e12 or more (beyond exact micro-unit sums)

Negative rates and terms, empty or repeated ids, bad dates and extra fields
are kept, as the scoring job always did.  No data line ever fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk import schemas
from loanrisk.functions.csv_fields import raw_csv_fields, unquote_field
from loanrisk.functions.numbers import (
    bigint_from_core,
    double_core,
    double_from_core,
    integer_core,
    is_finite,
    parse_iso_date,
)
from loanrisk.functions.scoring import total_repayment

HEADER_FIRST_FIELD = "loan_id"

TOO_FEW_FIELDS = "too_few_fields"
BAD_AMOUNT = "bad_amount"
NON_POSITIVE_AMOUNT = "non_positive_amount"
BAD_RATE = "bad_rate"
BAD_TERM = "bad_term"
ZERO_TERM = "zero_term"
OUT_OF_RANGE = "out_of_range"
REJECT_REASONS = (
    TOO_FEW_FIELDS,
    BAD_AMOUNT,
    NON_POSITIVE_AMOUNT,
    BAD_RATE,
    BAD_TERM,
    ZERO_TERM,
    OUT_OF_RANGE,
)

MIN_AMOUNT = 1e-6
MAX_MAGNITUDE = 9e12

HEADER = "header"
VALID = "valid"
REJECTED = "rejected"


def _one_row(df: DataFrame, keep: list[str], *fields: Column) -> DataFrame:
    """``keep`` plus ``fields`` as columns, produced by a one-row ``inline`` generator.

    Catalyst neither pushes filters through a generator nor inlines its
    outputs into later expressions, so each field is computed once per row
    and the generated code of each step stays small.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into six positional fields and typed values.

    Adds ``n_fields``, ``is_header`` and the six loan columns; keeps
    ``source_file``, ``line_no`` and ``value``.  Missing fields are NULL,
    extra fields are ignored, ids keep their exact text.

    Three small steps, each a one-row generator: the field texts (split and
    unquoted), the number texts matched against their grammars, and the
    typed values.  Each line is split and matched exactly once, and every
    later predicate refers to plain columns.
    """
    keep = ["source_file", "line_no", "value"]
    split = lines.select(*keep, raw_csv_fields(F.col("value")).alias("_fields"))

    def field(i: int) -> Column:
        return unquote_field(F.get(F.col("_fields"), i))

    texts = _one_row(
        split,
        keep,
        F.size(F.col("_fields")).cast("int").alias("n_fields"),
        field(0).alias("loan_id"),
        field(1).alias("customer_id"),
        field(2).alias("_amount"),
        field(3).alias("_rate"),
        field(4).alias("_term"),
        field(5).alias("_date"),
    )
    passed = ["n_fields", "loan_id", "customer_id"]
    cores = _one_row(
        texts,
        keep,
        *[F.col(c) for c in passed],
        double_core(F.col("_amount")).alias("_amount"),
        double_core(F.col("_rate")).alias("_rate"),
        integer_core(F.col("_term")).alias("_term"),
        parse_iso_date(F.col("_date")).alias("issue_date"),
    )
    return _one_row(
        cores,
        keep,
        F.col("n_fields"),
        (F.col("loan_id") == F.lit(HEADER_FIRST_FIELD)).alias("is_header"),
        F.col("loan_id"),
        F.col("customer_id"),
        double_from_core(F.col("_amount")).alias("loan_amount"),
        double_from_core(F.col("_rate")).alias("interest_rate"),
        bigint_from_core(F.col("_term")).alias("loan_term"),
        F.col("issue_date"),
    )


def reject_reason(
    amount: Column, rate: Column, term: Column, n_fields: Column | None = None
) -> Column:
    """First failing check as a string, NULL for a valid loan."""
    chain = F.when(n_fields < 6, F.lit(TOO_FEW_FIELDS)) if n_fields is not None else None

    def step(cond: Column, reason: str):
        nonlocal chain
        chain = F.when(cond, F.lit(reason)) if chain is None else chain.when(cond, F.lit(reason))

    step(~is_finite(amount), BAD_AMOUNT)
    step(amount <= 0, NON_POSITIVE_AMOUNT)
    step(~is_finite(rate), BAD_RATE)
    step(term.isNull(), BAD_TERM)
    step(term == 0, ZERO_TERM)
    repayment = total_repayment(amount, rate, term)
    step(
        (amount < F.lit(MIN_AMOUNT))
        | (F.abs(amount) >= F.lit(MAX_MAGNITUDE))
        | (F.abs(repayment) >= F.lit(MAX_MAGNITUDE)),
        OUT_OF_RANGE,
    )
    return chain


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines plus ``line_kind`` (header / valid / rejected) and ``reject_reason``."""
    parsed = parse_lines(lines)
    reason = reject_reason(
        F.col("loan_amount"), F.col("interest_rate"), F.col("loan_term"), F.col("n_fields")
    )
    return parsed.select(
        "*",
        F.when(F.col("is_header"), F.lit(None).cast("string")).otherwise(reason).alias("reject_reason"),
    ).withColumn(
        "line_kind",
        F.when(F.col("is_header"), F.lit(HEADER))
        .when(F.col("reject_reason").isNull(), F.lit(VALID))
        .otherwise(F.lit(REJECTED)),
    )


def parsed_loan_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its field count and typed fields, validity not judged."""
    parsed = parse_lines(lines)
    return parsed.where(~F.col("is_header")).select(*schemas.PARSED_LINE_COLUMNS)


def valid_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("line_kind") == VALID).select(*schemas.VALID_LINE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("line_kind") == REJECTED).select(*schemas.REJECT_LINE_COLUMNS)


def line_counts() -> list[Column]:
    """Aggregate columns tallying lines read, headers, valid and rejected."""
    return [
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("line_kind") == HEADER).alias("header_lines"),
        F.count_if(F.col("line_kind") == VALID).alias("valid_lines"),
        F.count_if(F.col("line_kind") == REJECTED).alias("rejected_lines"),
    ]


def classify_records(records: DataFrame) -> DataFrame:
    """Typed loan records plus ``reject_reason`` (NULL when valid) under the line rules.

    A NULL ``customer_id`` becomes the empty string, as an empty CSV field would.
    """
    return records.select(
        F.col("loan_id"),
        F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"),
        F.col("customer_id").alias("_raw_customer_id"),
        "loan_amount",
        "interest_rate",
        "loan_term",
        "issue_date",
        reject_reason(F.col("loan_amount"), F.col("interest_rate"), F.col("loan_term")).alias(
            "reject_reason"
        ),
    )


def valid_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull()).select(*schemas.LOAN_FIELDS)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Failing records with their six columns unchanged and ``reject_reason``."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "loan_id",
        F.col("_raw_customer_id").alias("customer_id"),
        "loan_amount",
        "interest_rate",
        "loan_term",
        "issue_date",
        "reject_reason",
    )
