"""Keep the customer table, the quarantine and the risk report current as files land.

Landed files are read with the file stream source, oldest modification time
first, whole files per micro-batch, nothing dropped for lateness.  They are CSV
text files, or Parquet files of lines that keep ``source_file`` and ``line_no``.  Two
queries read the landing folder and a third what the second writes, each with its own
checkpoint:

* **Quarantine.** Each micro-batch numbers its lines (a batch DataFrame
  inside ``foreachBatch``), classifies them and writes the rejects to
  ``quarantine/batch_id=N``.  A micro-batch replayed after a failure writes
  the same partition again, so every rejected line appears exactly once.

* **Customers.** Valid loans are scored and aggregated per customer with
  Spark's stateful streaming aggregation (state kept in the checkpoint's
  state store, update output mode).  Each micro-batch's changed customers go
  to ``customers/batch_id=N``; the current table is the latest row per
  customer.  Replays rewrite the same partitions from the same state.

* **Distribution.** Changed customers are read as they are written.  The state store
  keeps each customer's last category and total, so a change is told from the state
  alone: the customer leaves the old category and joins the new one.  The sums of
  these moves go to ``distribution/batch_id=N``, and the live risk report adds them
  up.  A customer row that is delivered again changes nothing.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from loanrisk import schemas
from loanrisk.functions.exact import EXACT_TOTAL
from loanrisk.functions.scoring import TIERED, ScoringModel
from loanrisk.operators import cleaning, portfolio
from loanrisk.operators.scoring import score_loans
from loanrisk.schemas import ddl
from loanrisk.sources.text_files import number_lines, relative_path, without_carriage_return

QUARANTINE_DIR = "quarantine"
CUSTOMERS_DIR = "customers"
SNAPSHOTS_DIR = "customer_snapshots"
# Every this many micro-batches the current customer table is written whole,
# so later batches and readers read one snapshot plus the change log after it.
SNAPSHOT_EVERY = 20
_NO_SNAPSHOT = -1
DISTRIBUTION_DIR = "distribution"
# Customers are dealt to so many groups, whose categories are kept together; fixed for the life of a state folder.
CUSTOMER_GROUPS = 2048
CHECKPOINTS_DIR = "checkpoints"
# Files are taken however late they arrive or however old they are; the source's own default is a week.
MAX_FILE_AGE = "36500d"
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves its changes only; whole states are saved now and then, in the background.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of a state costs a lookup per changed row.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def landed_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1, input_format: str = "text"
) -> DataFrame:
    """Streaming lines of the files under ``landing_dir``.

    Text files (``text``) give ``_file, _block, value``; Parquet files of lines
    (``lines``) give ``source_file, line_no, value``.
    """
    files = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if input_format == "lines":
        return files.schema(schemas.LINES).parquet(landing_dir)
    return files.option("lineSep", "\n").text(landing_dir).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        without_carriage_return(F.col("value")).alias("value"),
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_quarantine_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
    input_format: str = "text",
) -> StreamingQuery:
    """Append each rejected landed line with its reason, exactly once across restarts."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if input_format == "text":
            batch = number_lines(batch.withColumn("_row", F.monotonically_increasing_id()), landing_dir)
        rejects = cleaning.rejected_lines(cleaning.classify_lines(batch))
        rejects.write.mode("overwrite").parquet(f"{state_dir}/{QUARANTINE_DIR}/batch_id={batch_id}")

    stream = landed_stream(spark, landing_dir, max_files_per_trigger, input_format)
    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{state_dir}/{CHECKPOINTS_DIR}/{QUARANTINE_DIR}"
    )
    return _trigger(writer, available_now, interval).start()


def _latest_per_customer(rows: DataFrame, columns: list[str]) -> DataFrame:
    latest = rows.groupBy("customer_id").agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_row"))
    return latest.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in columns])


def _latest_snapshot(spark: SparkSession, state_dir: str, before: int | None) -> tuple[int, DataFrame]:
    """Id and rows of the newest customer snapshot older than ``before`` (all when None)."""
    snapshots = spark.read.option("basePath", f"{state_dir}/{SNAPSHOTS_DIR}").parquet(
        f"{state_dir}/{SNAPSHOTS_DIR}/batch_id=*"
    )
    ids = snapshots.select("batch_id") if before is None else snapshots.select("batch_id").where(
        F.col("batch_id") < before
    )
    newest = ids.agg(F.max("batch_id")).first()[0]
    newest = _NO_SNAPSHOT if newest is None else int(newest)
    return newest, snapshots.where(F.col("batch_id") == newest)


def _customers_before(spark: SparkSession, state_dir: str, before: int | None) -> DataFrame:
    """Latest row per customer from the newest snapshot and the change log after it."""
    columns = [c for c in schemas.CUSTOMER_LOAN_COLUMNS if c != "customer_id"]
    snapshot_id, snapshot = _latest_snapshot(spark, state_dir, before)
    log = _read_batches(spark, f"{state_dir}/{CUSTOMERS_DIR}")
    rows = snapshot.select("customer_id", *columns, "batch_id")
    if log is not None:
        recent = log.where(F.col("batch_id") > snapshot_id)
        if before is not None:
            recent = recent.where(F.col("batch_id") < before)
        rows = rows.unionByName(recent.select("customer_id", *columns, "batch_id"))
    return rows


def _start_snapshots(spark: SparkSession, state_dir: str) -> None:
    """An empty snapshot, so the snapshot folder always exists (idempotent)."""
    spark.createDataFrame([], schemas.CUSTOMER_LOANS).write.mode("overwrite").parquet(
        f"{state_dir}/{SNAPSHOTS_DIR}/batch_id={_NO_SNAPSHOT}"
    )


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """A ``batch_id``-partitioned folder, or None before its first micro-batch."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return None


class CategoryMoves(StatefulProcessor):
    """Keeps the last category and total of a group of customers; gives what changed customers leave and join.

    Rows have the category, the customer's total, and a count of 1 where the customer
    joins and -1 where it leaves.  The state is read and written once per group and
    micro-batch, as a table, however many customers have changed.
    """

    OUTPUT = "overall_risk_category string, total double, moved int"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "customers binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        columns = ["customer_id", "overall_risk_category", "total_loans", "batch_id"]
        new = pd.concat([r[columns] for r in rows]).sort_values("batch_id", kind="stable")
        state = self.last.get()
        old = new.iloc[:0] if state is None else pd.read_parquet(io.BytesIO(state[0]))
        # Of rows with the same batch_id the known one, which comes first, is kept.
        known = pd.concat([old.assign(moved=-1), new.drop_duplicates("customer_id", keep="last").assign(moved=1)])
        known = known.sort_values("batch_id", ascending=False, kind="stable")
        latest = known.drop_duplicates("customer_id")
        joined = latest[latest["moved"] == 1]
        left = known[(known["moved"] == -1) & known["customer_id"].isin(joined["customer_id"])]
        if len(joined):
            self.last.update((latest[columns].to_parquet(index=False),))
        moves = pd.concat([left, joined]).rename(columns={"total_loans": "total"})
        yield moves[["overall_risk_category", "total", "moved"]].astype({"moved": "int32"})

    def close(self) -> None:
        pass


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk, so that it may outgrow the executors' memory."""
    # A query keeps the settings it was started with.
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    try:
        for name, value in _STATE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_distribution_stream(
    spark: SparkSession, state_dir: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep the risk distribution current from the customers that the customer stream has changed.

    Start it after the customer stream, whose folder it reads.
    """
    changed = (
        spark.readStream.schema(f"{ddl(schemas.CUSTOMER_LOANS)}, batch_id bigint")
        .option("maxFileAge", MAX_FILE_AGE)
        # A micro-batch that is written again replaces its files.
        .option("ignoreMissingFiles", "true")
        .parquet(f"{state_dir}/{CUSTOMERS_DIR}")
        .select("customer_id", "overall_risk_category", "total_loans", "batch_id")
    )
    changed = changed.withColumn("customer_group", F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_GROUPS)))
    moves = changed.groupBy("customer_group").transformWithStateInPandas(CategoryMoves(), CategoryMoves.OUTPUT, "update", "none")

    def write_batch(moved: DataFrame, batch_id: int) -> None:
        total = F.col("total").cast(EXACT_TOTAL)
        delta = moved.groupBy("overall_risk_category").agg(
            F.sum("moved").alias("d_count"),
            F.sum(F.when(F.col("moved") > 0, total).otherwise(-total)).cast(EXACT_TOTAL).alias("d_total"),
        )
        delta.write.mode("overwrite").parquet(f"{state_dir}/{DISTRIBUTION_DIR}/batch_id={batch_id}")

    writer = (
        moves.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/{CHECKPOINTS_DIR}/{DISTRIBUTION_DIR}")
    )
    with _state_on_disk(spark):
        return _trigger(writer, available_now, interval).start()


def start_customer_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    model: ScoringModel = TIERED,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
    input_format: str = "text",
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep per-customer summaries current as files land.

    The state holds one row per customer and is kept on disk.
    """
    lines = landed_stream(spark, landing_dir, max_files_per_trigger, input_format)
    if input_format == "text":
        lines = lines.select(
            relative_path(F.col("_file"), landing_dir).alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            "value",
        )
    scored = score_loans(cleaning.valid_lines(cleaning.classify_lines(lines)), model)
    partials = portfolio.customer_partials(scored)
    customers_path = f"{state_dir}/{CUSTOMERS_DIR}"
    columns = [c for c in schemas.CUSTOMER_LOAN_COLUMNS if c != "customer_id"]

    def write_batch(changed_partials: DataFrame, batch_id: int) -> None:
        updated_at: Column = F.date_trunc("second", F.current_timestamp())
        changed = portfolio.finish_summary(changed_partials, model, updated_at).select(
            *schemas.CUSTOMER_LOAN_COLUMNS
        )
        changed.write.mode("overwrite").parquet(f"{customers_path}/batch_id={batch_id}")
        if batch_id > 0 and batch_id % snapshot_every == 0:
            whole = _latest_per_customer(_customers_before(spark, state_dir, batch_id + 1), columns)
            whole.select(*schemas.CUSTOMER_LOAN_COLUMNS).write.mode("overwrite").parquet(
                f"{state_dir}/{SNAPSHOTS_DIR}/batch_id={batch_id}"
            )

    _start_snapshots(spark, state_dir)
    # So that the distribution stream finds the folder before the first change.
    spark.createDataFrame([], schemas.CUSTOMER_LOANS).write.mode("ignore").parquet(f"{customers_path}/batch_id={_NO_SNAPSHOT}")

    writer = (
        partials.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/{CHECKPOINTS_DIR}/{CUSTOMERS_DIR}")
    )
    with _state_on_disk(spark):
        return _trigger(writer, available_now, interval).start()


def run_landing_streams(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    max_files_per_trigger: int = 1,
    model: ScoringModel = TIERED,
    snapshot_every: int = SNAPSHOT_EVERY,
    input_format: str = "text",
) -> None:
    """Process every file landed so far with all three queries, then stop (restartable)."""
    queries = [
        start_quarantine_stream(spark, landing_dir, state_dir, max_files_per_trigger, input_format=input_format),
        start_customer_stream(
            spark,
            landing_dir,
            state_dir,
            model,
            max_files_per_trigger,
            snapshot_every=snapshot_every,
            input_format=input_format,
        ),
    ]
    for query in queries:
        query.awaitTermination()
    start_distribution_stream(spark, state_dir).awaitTermination()


def current_customers(spark: SparkSession, state_dir: str) -> DataFrame:
    """The customer table as of the latest micro-batch: latest row per customer."""
    _start_snapshots(spark, state_dir)
    columns = [c for c in schemas.CUSTOMER_LOAN_COLUMNS if c != "customer_id"]
    return _latest_per_customer(_customers_before(spark, state_dir, None), columns).select(
        *schemas.CUSTOMER_LOAN_COLUMNS
    )


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every rejected line seen so far."""
    rejects = _read_batches(spark, f"{state_dir}/{QUARANTINE_DIR}")
    if rejects is None:
        return spark.createDataFrame([], "source_file string, line_no bigint, value string, reject_reason string")
    return rejects.select(*schemas.REJECT_LINE_COLUMNS)


def current_distribution(spark: SparkSession, state_dir: str) -> DataFrame:
    """Customers and mean total borrowing per overall category, from the summed deltas."""
    deltas = _read_batches(spark, f"{state_dir}/{DISTRIBUTION_DIR}")
    if deltas is None:
        return spark.createDataFrame([], "overall_risk_category string, count bigint, avg_loan_amount double")
    sums = deltas.groupBy("overall_risk_category").agg(
        F.sum("d_count").alias("count"), F.sum("d_total").alias("total")
    )
    return sums.where(F.col("count") > 0).select(
        "overall_risk_category",
        F.col("count").cast("bigint").alias("count"),
        F.try_divide(F.col("total").cast("double"), F.col("count")).alias("avg_loan_amount"),
    )
