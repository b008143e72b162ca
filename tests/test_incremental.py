"""Incremental loads in any grouping, with a stopped run, equal the batch customer table."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loanrisk.plans import incremental, lines
from loanrisk.sources import read_landing_files, read_loan_lines
from tests.conftest import rows_of


def _expected(spark, tables_dir):
    return rows_of(lines.customer_loans_tiered(spark, tables_dir).drop("processing_timestamp").collect())


def test_groupings_and_restart(spark, small):
    state = tempfile.mkdtemp(prefix="loanrisk-incremental-")
    table = f"loanrisk_test.inc_{uuid.uuid4().hex[:8]}"
    root = tempfile.mkdtemp(prefix="loanrisk-tables-")
    lines_df = read_loan_lines(spark, small)
    manifest = read_landing_files(spark, small)
    # newest file first, to load out of arrival order
    reversed_manifest = manifest.withColumn("arrived_at", -F.unix_timestamp("arrived_at")).withColumn(
        "arrived_at", F.col("arrived_at").cast("timestamp")
    )
    incremental.load_new_files(spark, lines_df, reversed_manifest, state, table, 1, location_root=root)

    # a run that stops after writing its rejects and sums but before recording its files
    assert incremental.stage_run(spark, lines_df, manifest, state, 1) is not None
    while incremental.load_new_files(spark, lines_df, manifest, state, table, 1, location_root=root).files:
        pass
    got = rows_of(spark.table(table).drop("processing_timestamp", "bucket").collect())
    assert got == _expected(spark, small)
    assert rows_of(incremental.quarantine(spark, state).collect()) == rows_of(
        lines.reject_loan_lines(spark, small).collect()
    )
    assert incremental.load_new_files(spark, lines_df, manifest, state, table, None, location_root=root).files == 0


def test_history_follows_the_table_after_each_load(spark, small):
    """Every load's table, computed anew from all files so far, explains the recorded changes."""
    manifest = read_landing_files(spark, small)
    scored = lines.scored_lines(spark, small).join(manifest, "source_file").toPandas()
    scored["load"] = scored["arrived_at"].dt.to_period("Q").dt.start_time.dt.date
    expected, before = [], {}
    for load in sorted(scored["load"].unique()):
        sums = {}
        for row in scored[scored["load"] <= load].itertuples():
            weight = int(Decimal(row.loan_amount).quantize(Decimal("0.000001"), ROUND_HALF_UP) * 1_000_000)
            total, weighted = sums.get(row.customer_id, (0, 0))
            sums[row.customer_id] = total + weight, weighted + weight * row.credit_risk_score
        for customer, (total, weighted) in sums.items():
            score = weighted // total
            category = "Low Risk" if score >= 750 else "Medium Risk" if score >= 650 else "High Risk"
            old = before.get(customer, (None, None))
            if old[0] != category:
                expected.append((load, customer, *old, category, score))
            before[customer] = category, score
    assert len({r[0] for r in expected}) > 1
    assert rows_of(incremental.customer_table_history(spark, small, "quarter").collect()) == rows_of(expected)


def test_query_loads_every_period(spark, small):
    got = incremental.incremental_landing_load(spark, small).drop("processing_timestamp").collect()
    assert rows_of(got) == _expected(spark, small)


def test_one_run(spark, odd):
    state = tempfile.mkdtemp(prefix="loanrisk-incremental-")
    table = f"loanrisk_test.inc_{uuid.uuid4().hex[:8]}"
    incremental.load_new_files(
        spark, read_loan_lines(spark, odd), read_landing_files(spark, odd), state, table,
        location_root=tempfile.mkdtemp(prefix="loanrisk-tables-"),
    )
    assert rows_of(spark.table(table).drop("processing_timestamp", "bucket").collect()) == _expected(spark, odd)


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_load_rewrites_only_the_buckets_of_its_customers(spark, tmp_path):
    # Made-up landed lines: a first file with many customers, a second one with a single loan.
    many = [("a.csv", i, f"{i},{i},1000,5,12,2024-01-01") for i in range(1, 400)]
    more = [("b.csv", 1, "900,17,500,5,12,2024-01-02"), ("b.csv", 2, "901,new,500,5,12,2024-01-02"), ("b.csv", 3, "broken")]
    landed = spark.createDataFrame(many + more, "source_file string, line_no long, value string")
    when = dt.datetime(2024, 1, 2)
    manifest = spark.createDataFrame(
        [("a.csv", when), ("b.csv", when + dt.timedelta(days=1))], "source_file string, arrived_at timestamp"
    )
    state, root, table = str(tmp_path / "state"), str(tmp_path / "tables"), f"loanrisk_test.upsert_{uuid.uuid4().hex[:8]}"
    incremental.load_new_files(spark, landed, manifest, state, table, 1, location_root=root)
    before = _files(root)
    assert len(before) > 50

    # The second load stops after its commit, before the table is brought up to date.
    incremental.run_once(spark, landed, manifest, state, 1)
    assert _files(root) == before
    incremental.publish(spark, state, table, location_root=root)
    after = _files(root)
    touched = {p.parent.name for p in after.keys() ^ before.keys()}
    assert 1 <= len(touched) <= 2
    assert all(after[p] == before[p] for p in before if p.parent.name not in touched)
    loans = {r.customer_id: r.total_loans for r in spark.read.parquet(f"{root}/loanrisk_test.db/{table.split('.')[1]}").collect()}
    assert len(loans) == 400 and (loans["17"], loans["new"], loans["18"]) == (1500.0, 500.0, 1000.0)

    incremental.publish(spark, state, table, location_root=root)
    assert _files(root) == after


def test_many_tasks_can_share_the_lines_of_a_period(spark, tmp_path):
    # Made-up landed lines of one large file, written by one task.
    value = F.concat(F.col("id"), F.lit(","), F.xxhash64("id"), F.lit(",1000,5,12,2024-01-01"))
    landed = spark.range(0, 600_000, 1, 1).select(F.lit("a.csv").alias("source_file"), F.col("id").alias("line_no"), value.alias("value"))
    manifest = spark.createDataFrame([("a.csv", dt.datetime(2024, 1, 2))], "source_file string, arrived_at timestamp")
    [(_, lines_df, _)] = incremental.lines_by_period(landed, manifest, "quarter", str(tmp_path / "lines"))
    assert lines_df.count() == 600_000
    [file] = (tmp_path / "lines").rglob("*.parquet")
    groups = pq.ParquetFile(file).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) < 300_000


def test_loans_and_earlier_sums_are_shuffled_once(spark, small):
    scored = lines.scored_lines(spark, small)
    first = incremental._merged(None, scored)
    both = incremental._merged(first, scored)
    assert both.schema == first.schema
    got = {r.customer_id: r for r in both.collect()}
    for once in first.collect():
        twice = got[once.customer_id]
        assert (twice.loans, twice.sum_weight, twice.total_loans) == (2 * once.loans, 2 * once.sum_weight, 2 * once.total_loans)
        assert twice.previous_score == twice.new_score == once.new_score and once.previous_score is None
