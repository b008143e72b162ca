"""Landed lines parsed once and stored by kind, for all steps of a job to read.

A job needs its lines twice: the valid ones for its tables, the rejected ones for
the quarantine.  Parsing is the expensive part, so it is done in one pass that
writes typed loans and rejected texts to a staging folder, partitioned by
``line_kind``; each later step reads only its own kind and columns.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk import schemas
from loanrisk.operators import cleaning

log = logging.getLogger(__name__)

STAGED = T.StructType([*schemas.LINES.fields, *schemas.LOANS.fields]).add("reject_reason", "string").add("line_kind", "string")


@dataclass(frozen=True)
class LineCounts:
    total_lines: int
    header_lines: int
    valid_lines: int
    rejected_lines: int


def reported(observation: Observation) -> LineCounts:
    """The counts of a finished write, also in the log."""
    got = observation.get
    counts = LineCounts(**{k: int(got[k]) for k in ("total_lines", "header_lines", "valid_lines", "rejected_lines")})
    log.info("lines read %d, headers %d, valid %d, rejected %d", *counts.__dict__.values())
    return counts


def stage_lines(lines: DataFrame, path: str) -> LineCounts:
    """Parse and classify ``lines`` and write all but the headers below ``path``, replacing what is there."""
    observation = Observation("staged_lines")
    counted = cleaning.classify_lines(lines).observe(observation, *cleaning.line_counts())
    rejected = F.col("line_kind") == cleaning.REJECTED
    # A valid line's text is never read again.
    staged = counted.where(F.col("line_kind") != cleaning.HEADER).withColumn("value", F.when(rejected, F.col("value")))
    staged.select(*STAGED.names).write.mode("overwrite").partitionBy("line_kind").parquet(path)
    return reported(observation)


def valid_staged(spark: SparkSession, path: str) -> DataFrame:
    """The typed loans of a staging folder."""
    return cleaning.valid_lines(spark.read.schema(STAGED).parquet(path))


def rejected_staged(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of a staging folder, each with its reason."""
    return cleaning.rejected_lines(spark.read.schema(STAGED).parquet(path))
