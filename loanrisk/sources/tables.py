"""Typed Parquet inputs, read with their declared schemas.

A folder of tables holds one ``<name>.parquet`` per table.  Reading with a
declared schema skips inference and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk import schemas

LOAN_LINES = "loan_lines"
LANDING_FILES = "landing_files"
LOAN_RECORDS = "loan_records"
LOAN_OUTCOMES = "loan_outcomes"
RISK_PROFILES = "risk_profiles"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV lines: ``source_file, line_no, value``."""
    return spread(spark.read.schema(schemas.LINES).parquet(path))


def read_loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines of a folder of tables."""
    return read_lines_table(spark, table_path(tables_dir, LOAN_LINES))


def spread(lines: DataFrame) -> DataFrame:
    """Hash-spread lines over the cluster when the scan would leave three quarters of the cores idle.

    A landed table stored as one large row group or one unsplittable file
    would otherwise be parsed by a single task; on a large input the scan is
    already wider than the cluster and nothing changes.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() * 4 > cores:
        return lines
    return lines.repartition(cores, "source_file", "line_no")


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of landed files: ``source_file, producer, business_date, arrived_at``."""
    return spark.read.schema(schemas.LANDING_FILES).parquet(table_path(tables_dir, LANDING_FILES))


def read_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed loan extract with the six loan columns."""
    return spark.read.schema(schemas.LOANS).parquet(table_path(tables_dir, LOAN_RECORDS))


def read_loan_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How landed loans turned out: ``loan_id, status, status_date``."""
    return spark.read.schema(schemas.LOAN_OUTCOMES).parquet(table_path(tables_dir, LOAN_OUTCOMES))


def read_risk_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk profiles for synthetic loan books."""
    return spark.read.schema(schemas.RISK_PROFILES).parquet(table_path(tables_dir, RISK_PROFILES))
