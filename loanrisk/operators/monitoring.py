"""Data-quality monitoring over classified landed lines and the landing manifest.

Each report first aggregates the lines per landed file (partial aggregation
before the shuffle, output one row per file and kind), and only then joins
the manifest, so the join sides are as small as the number of files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.exact import exact_partial_sum, exact_sum
from loanrisk.functions.numbers import WHITE_SPACE
from loanrisk.operators.cleaning import HEADER, REJECTED, VALID
from loanrisk.sinks import shared_work_dir


def per_file_counts(classified: DataFrame) -> DataFrame:
    """Per ``source_file``: total, header, valid and rejected lines and valid principal."""
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("line_kind") == HEADER).alias("header_lines"),
        F.count_if(F.col("line_kind") == VALID).alias("valid_lines"),
        F.count_if(F.col("line_kind") == REJECTED).alias("rejected_lines"),
        exact_sum(F.when(F.col("line_kind") == VALID, F.col("loan_amount"))).alias("valid_amount"),
    )


def landing_quality(classified: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per manifest entry with its line counts; files without lines get zeros."""
    counts = per_file_counts(classified)
    joined = manifest.join(counts, "source_file", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "source_file",
        "producer",
        "business_date",
        "arrived_at",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("total_lines", "header_lines", "valid_lines", "rejected_lines")],
        F.coalesce(F.col("valid_amount"), F.lit(0.0)).alias("valid_amount"),
    )


def reject_rate_by_producer(classified: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per producer: data lines, rejected lines, their share and the leading reason.

    Lines are counted per (file, reason) first; after the manifest join one
    aggregation per producer yields the totals and, with ``min_by`` over
    (-lines, reason), the reason with most lines, ties by name.
    """
    per_file_reason = (
        classified.where(F.col("line_kind") != HEADER)
        .groupBy("source_file", "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_producer_reason = (
        per_file_reason.join(manifest.select("source_file", "producer"), "source_file")
        .groupBy("producer", "reject_reason")
        .agg(F.sum("lines").alias("lines"))
    )
    rejected = F.col("reject_reason").isNotNull()
    totals = per_producer_reason.groupBy("producer").agg(
        F.sum("lines").cast("bigint").alias("data_lines"),
        F.sum(F.when(rejected, F.col("lines"))).cast("bigint").alias("rejected_lines"),
        F.min_by(
            F.col("reject_reason"), F.when(rejected, F.struct(-F.col("lines"), F.col("reject_reason")))
        ).alias("top_reason"),
    )
    producers = manifest.select("producer").distinct()
    result = producers.join(totals, "producer", "left")
    zero = F.lit(0).cast("bigint")
    data = F.coalesce(F.col("data_lines"), zero)
    rejected_lines = F.coalesce(F.col("rejected_lines"), zero)
    return result.select(
        "producer",
        data.alias("data_lines"),
        rejected_lines.alias("rejected_lines"),
        F.when(data > 0, rejected_lines / data).otherwise(F.lit(0.0)).alias("reject_share"),
        "top_reason",
    )


def daily_volume(valid: DataFrame, manifest: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per business date: listed files, valid loans, principal and late loans."""
    per_file_day = valid.groupBy("source_file", "issue_date").agg(
        F.count(F.lit(1)).alias("loans"), exact_partial_sum(F.col("loan_amount")).alias("principal")
    )
    dated = per_file_day.join(manifest.select("source_file", "business_date"), "source_file")
    late = F.col("issue_date") < F.date_sub(F.col("business_date"), late_after_days)
    loans = dated.groupBy("business_date").agg(
        F.sum("loans").alias("valid_loans"),
        F.sum("principal").cast("double").alias("principal"),
        F.sum(F.when(late, F.col("loans")).otherwise(F.lit(0))).alias("late_loans"),
    )
    files = manifest.groupBy("business_date").agg(F.count(F.lit(1)).alias("files"))
    joined = files.join(loans, "business_date", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "business_date",
        "files",
        F.coalesce(F.col("valid_loans").cast("bigint"), zero).alias("valid_loans"),
        F.coalesce(F.col("principal"), F.lit(0.0)).alias("principal"),
        F.coalesce(F.col("late_loans").cast("bigint"), zero).alias("late_loans"),
    )


def redelivered_lines(classified: DataFrame) -> DataFrame:
    """Identical non-header, non-blank line texts seen more than once.

    Lines are counted by a 64-bit hash of their text first.  Only lines whose
    hash occurs twice are grouped by the text itself, so texts delivered once
    are not shuffled while the repeated hashes are few enough to broadcast.
    The hashes are written to the shared folder, from where Spark knows their size.
    """
    data = classified.where(~F.col("is_header") & ~F.col("value").rlike(f"^{WHITE_SPACE}*$")).select(
        "value", "source_file", F.xxhash64("value").alias("_hash")
    )
    repeated = data.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_hash")
    spark = classified.sparkSession
    path = f"{shared_work_dir(spark)}/repeated-line-hashes-{uuid.uuid4().hex}"
    repeated.write.parquet(path)
    candidates = data.join(spark.read.schema(repeated.schema).parquet(path), "_hash", "left_semi")
    per_file = candidates.groupBy("value", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_file.groupBy("value").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("source_file").alias("first_file"),
    )
    return per_value.where(F.col("copies") >= 2)


def duplicate_loan_ids(valid_with_value: DataFrame) -> DataFrame:
    """Loan ids on two or more valid lines: copies, distinct line texts, distinct files.

    Spark plans the two distinct counts with partial aggregation on
    (loan id, text) and (loan id, file) before any shuffle, so even a loan id
    on a large share of all lines sends few rows per task.  Texts are told
    apart by 128 bits of hash; the texts themselves, which can be long, are
    never shuffled.
    """
    text = F.struct(F.xxhash64("value"), F.xxhash64(F.lit(1), "value"))
    per_id = valid_with_value.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(text).alias("distinct_values"),
        F.count_distinct("source_file").alias("files"),
    )
    return per_id.where(F.col("copies") >= 2)
