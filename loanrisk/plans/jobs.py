"""The batch jobs: landed CSV lines or typed records in, tables or files out.

``loan_csv_to_customer_table`` is the deployed job: parse, validate, score
with the tiered model, roll up per customer and replace the customer table,
with rejected lines quarantined.  ``ingest_scored_loans`` writes the per-loan
table instead; ``loan_csv_to_json_summaries`` is the local run with the flat
model and JSON Lines output; ``loan_records_to_customer_table`` runs on the
typed extract.  Lines are parsed once; each job reports counts of lines read,
headers, valid and rejected lines, taken with ``DataFrame.observe`` meanwhile.

Input locations are either a lines table (Parquet with ``source_file,
line_no, value``) or a folder of raw text files, chosen with ``input_format``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk import schemas
from loanrisk.functions.scoring import FLAT, TIERED, ScoringModel
from loanrisk.operators import cleaning, portfolio, reports
from loanrisk.operators.scoring import score_loans
from loanrisk.sinks import replace_table, shared_work_dir
from loanrisk.plans.lines import RISK_DISTRIBUTION_SORTED_SQL
from loanrisk.plans.staged_lines import LineCounts, rejected_staged, reported, stage_lines, valid_staged
from loanrisk.sources import read_text_lines
from loanrisk.sources.tables import LOAN_LINES, read_lines_table, table_path

NAMESPACE = "loanrisk"

QUARANTINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)
RECORD_QUARANTINE = T.StructType(list(schemas.LOANS.fields) + [T.StructField("reject_reason", T.StringType())])
SCORED_LOANS = T.StructType(
    list(schemas.LINES.fields[:2])
    + list(schemas.LOANS.fields)
    + [
        T.StructField("total_repayment", T.DoubleType()),
        T.StructField("monthly_payment", T.DoubleType()),
        T.StructField("dti_ratio", T.DoubleType()),
        T.StructField("credit_risk_score", T.LongType()),
        T.StructField("risk_category", T.StringType()),
    ]
)


def read_input_lines(spark: SparkSession, location: str, input_format: str = "lines") -> DataFrame:
    """Landed lines from a lines table (``lines``) or a folder of text files (``text``)."""
    if input_format == "lines":
        return read_lines_table(spark, location)
    if input_format == "text":
        return read_text_lines(spark, location, root=location)
    raise ValueError(f"unknown input format {input_format!r}")


def _counted(classified: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    observation = Observation(name)
    return classified.observe(observation, *cleaning.line_counts()), observation


def _stamp(as_of: dt.datetime | None):
    """``processing_timestamp`` column: ``as_of`` when given (reruns, backfills), else the run time."""
    return None if as_of is None else F.lit(as_of).cast("timestamp")


def _staged(
    spark: SparkSession, location: str, input_format: str, quarantine_table: str, root: str | None
) -> tuple[DataFrame, LineCounts]:
    """Parse the input once: its rejects are in the quarantine table, its valid loans are returned.

    The staging folder stays under the shared work folder and can be deleted when the job is over.
    """
    path = f"{shared_work_dir(spark)}/{NAMESPACE}/staged-{uuid.uuid4().hex}"
    counts = stage_lines(read_input_lines(spark, location, input_format), path)
    replace_table(spark, rejected_staged(spark, path), quarantine_table, QUARANTINE, root)
    return valid_staged(spark, path), counts


def run_customer_table_job(
    spark: SparkSession,
    input_location: str,
    table: str,
    quarantine_table: str,
    input_format: str = "lines",
    model: ScoringModel = TIERED,
    location_root: str | None = None,
    as_of: dt.datetime | None = None,
) -> LineCounts:
    """Lines -> validate -> score -> per-customer table (replaced); rejects quarantined."""
    valid, counts = _staged(spark, input_location, input_format, quarantine_table, location_root)
    customers = portfolio.customer_summary(score_loans(valid, model), model, _stamp(as_of))
    replace_table(spark, customers, table, schemas.CUSTOMER_LOANS, location_root)
    return counts


def run_scored_loans_job(
    spark: SparkSession,
    input_location: str,
    loans_table: str,
    quarantine_table: str,
    input_format: str = "lines",
    model: ScoringModel = TIERED,
    location_root: str | None = None,
) -> LineCounts:
    """Lines -> validate -> per-loan scored table (replaced); rejects quarantined."""
    valid, counts = _staged(spark, input_location, input_format, quarantine_table, location_root)
    scored = score_loans(valid, model).select(*schemas.SCORED_LINE_COLUMNS)
    replace_table(spark, scored, loans_table, SCORED_LOANS, location_root)
    return counts


JSON_SUMMARY = T.StructType(
    [f for f in schemas.CUSTOMER_LOANS.fields if f.name != "processing_timestamp"]
    + [T.StructField("processing_timestamp", T.StringType())]
)


def run_json_summaries_job(
    spark: SparkSession,
    input_location: str,
    output_dir: str,
    input_format: str = "lines",
    model: ScoringModel = FLAT,
    as_of: dt.datetime | None = None,
) -> LineCounts:
    """Lines -> validate -> score -> per-customer JSON Lines files (folder replaced)."""
    classified = cleaning.classify_lines(read_input_lines(spark, input_location, input_format))
    counted, observation = _counted(classified, "json_summary_lines")
    customers = portfolio.customer_summary(
        score_loans(cleaning.valid_lines(counted), model), model, _stamp(as_of)
    )
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    utc_text = F.date_format(
        F.to_utc_timestamp(F.col("processing_timestamp"), session_zone), "yyyy-MM-dd HH:mm:ss"
    )
    out = customers.withColumn("processing_timestamp", utc_text)
    out.write.mode("overwrite").json(output_dir)
    return reported(observation)


def read_json_summaries(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(JSON_SUMMARY).json(output_dir)


def run_records_customer_table_job(
    spark: SparkSession,
    records_location: str,
    table: str,
    quarantine_table: str,
    model: ScoringModel = TIERED,
    location_root: str | None = None,
    as_of: dt.datetime | None = None,
) -> None:
    """Typed records -> validate -> score -> per-customer table (replaced); rejects quarantined."""
    classified = cleaning.classify_records(spark.read.schema(schemas.LOANS).parquet(records_location))
    replace_table(spark, cleaning.rejected_records(classified), quarantine_table, RECORD_QUARANTINE, location_root)
    customers = portfolio.customer_summary(
        score_loans(cleaning.valid_records(classified), model), model, _stamp(as_of)
    )
    replace_table(spark, customers, table, schemas.CUSTOMER_LOANS, location_root)


def risk_report(spark: SparkSession, table: str) -> DataFrame:
    """The analyst's report over a stored customer table, largest category first."""
    return reports.sort_distribution(reports.risk_distribution(spark.table(table)))


# --- the jobs as named queries over a folder of tables ---------------------------------


def _table(name: str) -> str:
    return f"{NAMESPACE}.{name}"


def loan_csv_to_customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the deployed job on the landed lines and return the customer table as written."""
    table = _table("customer_loans")
    run_customer_table_job(
        spark, table_path(tables_dir, LOAN_LINES), table, _table("customer_loans_rejects"),
        location_root=shared_work_dir(spark),
    )
    return spark.table(table)


def ingest_scored_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-loan ingest and return the scored loan table as written."""
    table = _table("scored_loans")
    run_scored_loans_job(
        spark, table_path(tables_dir, LOAN_LINES), table, _table("scored_loans_rejects"),
        location_root=shared_work_dir(spark),
    )
    return spark.table(table)


def loan_csv_to_json_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the local flat-model job to JSON Lines and return the files read back."""
    output_dir = f"{shared_work_dir(spark)}/{NAMESPACE}/customer_summaries_json"
    run_json_summaries_job(spark, table_path(tables_dir, LOAN_LINES), output_dir)
    return read_json_summaries(spark, output_dir)


def loan_records_to_customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the typed-record job and return its customer table as written."""
    table = _table("customer_loans_from_records")
    run_records_customer_table_job(
        spark, table_path(tables_dir, "loan_records"), table, _table("loan_records_rejects"),
        location_root=shared_work_dir(spark),
    )
    return spark.table(table)


def risk_report_from_customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer table with the deployed job, then report from the stored table by name."""
    table = _table("customer_loans_for_report")
    run_customer_table_job(
        spark, table_path(tables_dir, LOAN_LINES), table, _table("customer_loans_for_report_rejects"),
        location_root=shared_work_dir(spark),
    )
    return risk_report(spark, table)


# The stored table holds exactly the tiered customer roll-up, so the report equals it.
RISK_REPORT_FROM_CUSTOMER_TABLE_SQL = RISK_DISTRIBUTION_SORTED_SQL
