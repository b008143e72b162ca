"""Recurring, restartable load of newly landed files into the customer table.

State lives in a folder (on the cluster, under the shared checkpoint folder):

``loaded_files/run_id=R``       files loaded by run R; written last, it commits the run
``lines/run_id=R``              the run's lines, parsed once: typed loans and rejected texts
``customer_sums/run_id=R``      mergeable per-customer sums, in hash buckets of customers
``touched_buckets/run_id=R``    the buckets that run R wrote
``history/run_id=R``            customers whose risk category run R set or changed
``published/table=T/run_id=R``  the customer table T shows all runs up to R

A run takes manifest entries not loaded by any committed run (in arrival
order, optionally at most ``max_files``), parses their lines, and merges the
new sums into the buckets of the customers concerned.  These buckets are
written anew; all others stay as earlier runs left them, so a bucket's current
sums are those of the last committed run that touched it.  Only then are the
files recorded as loaded.  A run stopped before that leaves folders of run R
that nobody reads; the next run reuses R and overwrites them, so a file is
counted exactly once, whatever the grouping or order of runs.

The customer table has the same buckets as partitions.  Publishing replaces
those touched since the table was last published, which can be repeated after
a stop without harm.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk import schemas
from loanrisk.functions.exact import floor_quotient
from loanrisk.functions.scoring import TIERED, ScoringModel
from loanrisk.operators import portfolio
from loanrisk.operators.scoring import score_loans
from loanrisk.plans.jobs import NAMESPACE
from loanrisk.plans.staged_lines import STAGED, stage_lines, valid_staged
from loanrisk.sinks import shared_work_dir, upsert_partitions
from loanrisk.sources import read_landing_files, read_loan_lines

LOADED = "loaded_files"
LINES = "lines"
SUMS = "customer_sums"
TOUCHED = "touched_buckets"
HISTORY = "history"
PUBLISHED = "published"

# Customers are dealt to so many buckets; fixed for the life of a state folder.
BUCKETS = 64
# Names of new files up to this many are sent to all tasks; beyond it, lines are joined by a shuffle.
MAX_BROADCAST_FILES = 500_000
# A row group is read by one task. Lines often come in order of time, so a period's lines may lie
# in few files; small row groups let all cores share them.
ROW_GROUP_BYTES = 8 << 20

_LOADED_SCHEMA = T.StructType().add("source_file", "string").add("run_id", "long")
_LINES_SCHEMA = T.StructType([*STAGED.fields]).add("run_id", "long")
_TOUCHED_SCHEMA = T.StructType().add("bucket", "integer").add("run_id", "long")
_HISTORY_SCHEMA = (
    T.StructType()
    .add("load_start", "date")
    .add("customer_id", "string")
    .add("previous_category", "string")
    .add("previous_score", "long")
    .add("new_category", "string")
    .add("new_score", "long")
    .add("run_id", "long")
)
# Stored sums have the same types after any number of runs.
_SUM_TYPES = {
    "total_loans": "decimal(38,18)",
    "total_repayments": "decimal(38,18)",
    "total_monthly_payment": "decimal(38,18)",
    "sum_weight": "decimal(38,0)",
    "sum_weighted_score": "decimal(38,0)",
}
_CUSTOMER_TABLE = T.StructType([*schemas.CUSTOMER_LOANS.fields, T.StructField("bucket", T.IntegerType())])


@dataclass(frozen=True)
class RunResult:
    run_id: int | None
    files: int


# Partition written empty when a state folder is first used, so reads never miss the folder.
_EMPTY_RUN = -1


def bucket() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")


def _read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A ``run_id``-partitioned folder of a state made by :func:`initialise`."""
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/run_id=*")


def initialise(spark: SparkSession, state_dir: str) -> None:
    """Create the state folders of a new state (idempotent)."""
    for name, schema in ((LOADED, _LOADED_SCHEMA), (TOUCHED, _TOUCHED_SCHEMA), (HISTORY, _HISTORY_SCHEMA), (LINES, _LINES_SCHEMA)):
        partitions = {"run_id": _EMPTY_RUN} | ({"line_kind": "rejected"} if name == LINES else {})
        columns = T.StructType([f for f in schema.fields if f.name not in partitions])
        path = "/".join([state_dir, name, *[f"{k}={v}" for k, v in partitions.items()]])
        spark.createDataFrame([], columns).write.mode("ignore").parquet(path)


def loaded_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files of committed runs: ``source_file, run_id``."""
    return _read_runs(spark, f"{state_dir}/{LOADED}", _LOADED_SCHEMA)


def _last_committed_run(spark: SparkSession, state_dir: str) -> int:
    """The number of the last committed run, -1 before the first."""
    last = loaded_files(spark, state_dir).agg(F.max("run_id")).first()[0]
    return _EMPTY_RUN if last is None else int(last)


def _bucket_runs(spark: SparkSession, state_dir: str, last: int) -> dict[int, int]:
    """Per bucket, the last committed run that wrote it; runs are committed in order."""
    touched = _read_runs(spark, f"{state_dir}/{TOUCHED}", _TOUCHED_SCHEMA).where(F.col("run_id") <= last)
    return {r.bucket: r.run_id for r in touched.groupBy("bucket").agg(F.max("run_id").alias("run_id")).collect()}


def _read_sums(spark: SparkSession, state_dir: str, runs: dict[int, int]) -> DataFrame:
    """Sums of the given buckets, each as the given run left it; files of other buckets are not opened."""
    root = f"{state_dir}/{SUMS}"
    paths = [f"{root}/run_id={run}/bucket={b}" for b, run in sorted(runs.items())]
    return spark.read.option("basePath", root).parquet(*paths).drop("run_id")


def _committed(spark: SparkSession, state_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """What all committed runs wrote to one of the state's folders."""
    initialise(spark, state_dir)
    last = _last_committed_run(spark, state_dir)
    return _read_runs(spark, f"{state_dir}/{name}", schema).where(F.col("run_id") <= last).drop("run_id")


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected lines of all committed runs."""
    lines = _committed(spark, state_dir, LINES, _LINES_SCHEMA)
    return lines.where("line_kind = 'rejected'").select(*schemas.REJECT_LINE_COLUMNS)


def history(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per committed run, the customers that entered the table or changed their risk category."""
    return _committed(spark, state_dir, HISTORY, _HISTORY_SCHEMA)


def _merged(previous: DataFrame | None, scored: DataFrame) -> DataFrame:
    """Sums of earlier loans and the new ones, and each customer's score before and after.

    Loans and earlier sums are added up in one grouping, so that they are shuffled once.
    """
    score = floor_quotient(F.col("sum_weighted_score"), F.col("sum_weight"))
    parts = portfolio.loan_sums(scored).withColumn("previous_score", F.lit(None).cast("bigint"))
    if previous is not None:
        parts = parts.unionByName(previous.select("customer_id", *portfolio.PARTIAL_SUMS, score.alias("previous_score")))
    sums = parts.groupBy("customer_id").agg(
        *[F.sum(c).cast(_SUM_TYPES.get(c, "bigint")).alias(c) for c in portfolio.PARTIAL_SUMS],
        F.max("previous_score").alias("previous_score"),
    )
    return sums.withColumn("new_score", score)


def _category_changes(merged: DataFrame, model: ScoringModel, load_start: Column) -> DataFrame:
    """Merged customers without an earlier category, or with another one."""
    old, new = F.col("previous_score"), F.col("new_score")
    return merged.select(
        load_start.cast("date").alias("load_start"),
        "customer_id",
        F.when(old.isNotNull(), model.category(old)).alias("previous_category"),
        "previous_score",
        model.category(new).alias("new_category"),
        "new_score",
    ).where("previous_category IS DISTINCT FROM new_category")


@dataclass(frozen=True)
class StagedRun:
    run_id: int
    new_files: DataFrame
    files: int


def stage_run(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    state_dir: str,
    max_files: int | None = None,
    model: ScoringModel = TIERED,
    load_start: Column | None = None,
) -> StagedRun | None:
    """Write the next run's lines, sums and history; nothing is visible until :func:`commit_run`.

    ``load_start`` is the day that the history records for the run, by default today.
    """
    initialise(spark, state_dir)
    last = _last_committed_run(spark, state_dir)
    run_id = last + 1
    pending = manifest.join(loaded_files(spark, state_dir).select("source_file"), "source_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("arrived_at", "source_file").limit(max_files)
    # The file list is fixed before the run writes anything, so later reads cannot change it.
    new_files = pending.select("source_file").checkpoint(eager=True)
    n_files = new_files.count()
    if n_files == 0:
        return None

    names = F.broadcast(new_files) if n_files <= MAX_BROADCAST_FILES else new_files
    staging = f"{state_dir}/{LINES}/run_id={run_id}"
    stage_lines(lines.join(names, "source_file", "left_semi"), staging)
    scored = score_loans(valid_staged(spark, staging), model)
    touched = valid_staged(spark, staging).select(bucket().alias("bucket")).distinct().coalesce(1)
    touched.write.mode("overwrite").parquet(f"{state_dir}/{TOUCHED}/run_id={run_id}")
    written = _bucket_runs(spark, state_dir, run_id)
    earlier = _bucket_runs(spark, state_dir, last)
    earlier = {b: run for b, run in earlier.items() if written[b] == run_id}
    previous = _read_sums(spark, state_dir, earlier) if earlier else None
    merged = _merged(previous, scored).withColumn("bucket", bucket())
    # One file per bucket, or several for a large one.
    merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{state_dir}/{SUMS}/run_id={run_id}")

    start = F.current_date() if load_start is None else load_start
    changes = f"{state_dir}/{HISTORY}/run_id={run_id}"
    sums = {b: run for b, run in written.items() if run == run_id}
    merged = _read_sums(spark, state_dir, sums) if sums else _merged(previous, scored)
    _category_changes(merged, model, start).write.mode("overwrite").parquet(changes)
    return StagedRun(run_id, new_files, n_files)


def commit_run(state_dir: str, staged: StagedRun) -> None:
    """Record the staged run's files as loaded; this makes the run visible.

    The names go into one file, which appears whole or not at all, so a run
    stopped midway never counts only some of its files as loaded.
    """
    staged.new_files.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/{LOADED}/run_id={staged.run_id}")


def run_once(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    state_dir: str,
    max_files: int | None = None,
    model: ScoringModel = TIERED,
    load_start: Column | None = None,
) -> RunResult:
    """Load the next group of unloaded files; returns the run id and number of files."""
    staged = stage_run(spark, lines, manifest, state_dir, max_files, model, load_start)
    if staged is None:
        return RunResult(None, 0)
    commit_run(state_dir, staged)
    return RunResult(staged.run_id, staged.files)


def publish(spark: SparkSession, state_dir: str, table: str, model: ScoringModel = TIERED, location_root: str | None = None) -> None:
    """Bring the customer table up to date: replace the buckets that changed since it was last published."""
    initialise(spark, state_dir)
    last = _last_committed_run(spark, state_dir)
    marks = f"{state_dir}/{PUBLISHED}/table={table}"
    spark.range(0).write.mode("ignore").parquet(f"{marks}/run_id={_EMPTY_RUN}")
    shown = _read_runs(spark, marks, T.StructType().add("id", "long").add("run_id", "long")).agg(F.max("run_id")).first()[0]
    runs = _bucket_runs(spark, state_dir, last)
    changed = {b: run for b, run in runs.items() if shown is None or run > shown}
    if changed:
        sums = _read_sums(spark, state_dir, changed)
        customers = portfolio.finish_summary(sums, model).withColumn("bucket", bucket())
    else:
        customers = spark.createDataFrame([], _CUSTOMER_TABLE)
    upsert_partitions(spark, customers, table, _CUSTOMER_TABLE, "bucket", location_root)
    spark.range(1).write.mode("overwrite").parquet(f"{marks}/run_id={last}")


def load_new_files(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    state_dir: str,
    table: str,
    max_files: int | None = None,
    model: ScoringModel = TIERED,
    location_root: str | None = None,
    load_start: Column | None = None,
) -> RunResult:
    """One scheduled run: load pending files (at most ``max_files``) and upsert their customers into the table."""
    result = run_once(spark, lines, manifest, state_dir, max_files, model, load_start)
    publish(spark, state_dir, table, model, location_root)
    return result


def lines_by_period(lines: DataFrame, manifest: DataFrame, unit: str, path: str) -> list[tuple[dt.date, DataFrame, DataFrame]]:
    """Store lines by the calendar period (``month``, ``quarter``) in which their file arrived, in UTC.

    Returns each period's first day, lines and manifest entries, in time order.
    A load of one period then reads that period's lines only.
    """
    days = F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int")
    dated = manifest.withColumn("period", F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), unit))
    placed = lines.join(dated.select("source_file", "period"), "source_file")
    placed.write.partitionBy("period").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    schema = T.StructType([*schemas.LINES.fields, T.StructField("period", T.DateType())])
    kept = lines.sparkSession.read.schema(schema).parquet(path)
    # One row per calendar period, however many files there are.
    periods = [row.period for row in dated.select("period").distinct().orderBy("period").collect()]
    return [(p, *(df.where(F.col("period") == F.lit(p)).drop("period") for df in (kept, dated))) for p in periods]


def _periods(spark: SparkSession, tables_dir: str, unit: str, root: str) -> list[tuple[dt.date, DataFrame, DataFrame]]:
    return lines_by_period(read_loan_lines(spark, tables_dir), read_landing_files(spark, tables_dir), unit, f"{root}/lines")


def incremental_landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files into a fresh state, one run per quarter of arrival; return the table."""
    location = shared_work_dir(spark)
    root = f"{location}/{NAMESPACE}/incremental-{uuid.uuid4().hex}"
    table = f"{NAMESPACE}.customer_loans_{uuid.uuid4().hex}"
    for start, lines, manifest in _periods(spark, tables_dir, "quarter", root):
        load_new_files(spark, lines, manifest, f"{root}/state", table, location_root=location, load_start=F.lit(start))
    return spark.table(table).select(*schemas.CUSTOMER_LOAN_COLUMNS)


def customer_table_history(spark: SparkSession, tables_dir: str, unit: str = "month") -> DataFrame:
    """Customers that entered the table or changed their risk category, per load of one period's files."""
    root = f"{shared_work_dir(spark)}/{NAMESPACE}/history-{uuid.uuid4().hex}"
    for start, lines, manifest in _periods(spark, tables_dir, unit, root):
        run_once(spark, lines, manifest, f"{root}/state", load_start=F.lit(start))
    return history(spark, f"{root}/state")
