"""Standing reports kept from mergeable sketches: drift of loads, and active borrowers.

The borrower report has a state folder.  Each update reads only files that no
earlier one counted and stores one sketch of their borrowers per business date
and producer (``borrowers/run_id=R``), then the names of the files
(``counted_files/run_id=R``), which makes the run count.  An update that stops
before that is repeated under the same number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.functions.scoring import FLAT, TIERED
from loanrisk.operators import drift
from loanrisk.operators.cleaning import classify_lines, valid_lines
from loanrisk.plans.incremental import lines_by_period
from loanrisk.plans.jobs import NAMESPACE
from loanrisk.plans.lines import classified_lines
from loanrisk.sinks import shared_work_dir
from loanrisk.sources import read_landing_files, read_loan_lines

BORROWERS, COUNTED = "borrowers", "counted_files"
_BORROWERS_SCHEMA = "business_date date, producer string, sketch binary, run_id long"
_COUNTED_SCHEMA = "source_file string, run_id long"
# 2**14 registers: a standard error of 0.8 percent.
SKETCH_POWER = 14


def portfolio_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of loan terms and scores per producer and monthly load, and their shift from the load before."""
    valid, manifest = valid_lines(classified_lines(spark, tables_dir)), read_landing_files(spark, tables_dir)
    return drift.drift(drift.load_sketches(valid, manifest, [TIERED, FLAT]))


def _runs(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    """One folder of the state, created empty if absent."""
    root = f"{state_dir}/{name}"
    spark.createDataFrame([], schema).drop("run_id").write.mode("ignore").parquet(f"{root}/run_id=-1")
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/run_id=*")


def count_new_borrowers(spark: SparkSession, lines: DataFrame, manifest: DataFrame, state_dir: str) -> int:
    """Add the borrowers of files that were not counted before; returns the number of such files."""
    counted = _runs(spark, state_dir, COUNTED, _COUNTED_SCHEMA)
    run_id = counted.agg(F.max("run_id")).first()[0]
    run_id = 0 if run_id is None else run_id + 1
    new = manifest.join(counted.select("source_file"), "source_file", "left_anti").select("source_file", "business_date", "producer")
    new = new.checkpoint(eager=True)
    files = new.count()
    if files:
        loans = valid_lines(classify_lines(lines.join(new.select("source_file"), "source_file", "left_semi")))
        days = loans.join(new, "source_file").groupBy("business_date", "producer")
        sketches = days.agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_POWER)).alias("sketch"))
        sketches.write.mode("overwrite").parquet(f"{state_dir}/{BORROWERS}/run_id={run_id}")
        new.select("source_file").coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/{COUNTED}/run_id={run_id}")
    return files


def borrower_activity(spark: SparkSession, manifest: DataFrame, state_dir: str) -> DataFrame:
    """Borrowers of the last 30 and 90 days and to date, for every listed date and producer and for all producers.

    Only sketches are read, one per run, date and producer.  The windows see one row per date.
    """
    runs = _runs(spark, state_dir, COUNTED, _COUNTED_SCHEMA).select("run_id").distinct()
    sketches = _runs(spark, state_dir, BORROWERS, _BORROWERS_SCHEMA).join(runs, "run_id", "left_semi")
    union = F.hll_union_agg("sketch").alias("sketch")
    # An array tells all producers together from a producer without a name.
    by_producer = sketches.groupBy("business_date", F.array("producer").alias("group")).agg(union)
    together = sketches.groupBy("business_date", F.array().cast("array<string>").alias("group")).agg(union)
    groups = manifest.select(F.array("producer").alias("group")).union(manifest.select(F.array().cast("array<string>"))).distinct()
    rows = manifest.select("business_date").distinct().join(groups, F.lit(True))
    rows = rows.join(by_producer.union(together), ["business_date", "group"], "left")
    day = F.unix_date("business_date")
    ordered = Window.partitionBy("group").orderBy(day)

    def borrowers(name: str, first: int):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(ordered.rangeBetween(first, 0))), F.lit(0)).alias(name)

    return rows.select(
        "business_date",
        F.get("group", F.lit(0)).alias("producer"),
        borrowers("borrowers_30_days", -29),
        borrowers("borrowers_90_days", -89),
        borrowers("borrowers_to_date", Window.unboundedPreceding),
    )


def active_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active borrowers per day and producer, brought up to date quarter by quarter as files arrive."""
    root = f"{shared_work_dir(spark)}/{NAMESPACE}/borrowers-{uuid.uuid4().hex}"
    manifest = read_landing_files(spark, tables_dir)
    for _, lines, arrived in lines_by_period(read_loan_lines(spark, tables_dir), manifest, "quarter", f"{root}/lines"):
        count_new_borrowers(spark, lines, arrived, f"{root}/state")
    return borrower_activity(spark, manifest, f"{root}/state")
