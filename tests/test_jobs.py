"""Sinks: tables replaced not appended, quarantine equals the reject report, files round-trip."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from loanrisk.plans import jobs, lines, records
from loanrisk.sources import read_loan_lines, read_text_lines
from loanrisk.sources.tables import table_path
from tests.conftest import rows_of


def _names():
    suffix = uuid.uuid4().hex[:8]
    return f"loanrisk_test.customers_{suffix}", f"loanrisk_test.rejects_{suffix}"


def test_customer_table_replaced_and_quarantined(spark, small):
    table, rejects = _names()
    root = tempfile.mkdtemp(prefix="loanrisk-tables-")
    counts = None
    for _ in range(2):
        counts = jobs.run_customer_table_job(spark, table_path(small, "loan_lines"), table, rejects, location_root=root)
    written = spark.table(table)
    expected = lines.customer_loans_tiered(spark, small)
    assert written.columns == expected.columns
    assert rows_of(written.drop("processing_timestamp").collect()) == rows_of(
        expected.drop("processing_timestamp").collect()
    )
    assert rows_of(spark.table(rejects).collect()) == rows_of(lines.reject_loan_lines(spark, small).collect())
    tally = lines.line_accounting(spark, small).first()
    assert (counts.total_lines, counts.header_lines, counts.valid_lines, counts.rejected_lines) == tuple(tally)


def test_scored_loans_table(spark, small):
    table, rejects = _names()
    root = tempfile.mkdtemp(prefix="loanrisk-tables-")
    for _ in range(2):
        jobs.run_scored_loans_job(spark, table_path(small, "loan_lines"), table, rejects, location_root=root)
    assert rows_of(spark.table(table).collect()) == rows_of(lines.score_loans_tiered(spark, small).collect())


def test_json_summaries_round_trip(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="loanrisk-json-"), "summaries")
    jobs.run_json_summaries_job(spark, table_path(small, "loan_lines"), out)
    jobs.run_json_summaries_job(spark, table_path(small, "loan_lines"), out)
    back = jobs.read_json_summaries(spark, out)
    expected = lines.customer_loans_flat(spark, small)
    assert back.count() == expected.count()
    assert rows_of(back.drop("processing_timestamp").collect()) == rows_of(
        expected.drop("processing_timestamp").collect()
    )
    stamps = {r.processing_timestamp for r in back.select("processing_timestamp").distinct().collect()}
    assert len(stamps) == 1 and len(next(iter(stamps))) == 19
    texts = spark.read.text(out).collect()
    assert len(texts) == back.count() and all(t.value.startswith("{") for t in texts)


def test_records_job(spark, small):
    table, rejects = _names()
    root = tempfile.mkdtemp(prefix="loanrisk-tables-")
    for _ in range(2):
        jobs.run_records_customer_table_job(spark, table_path(small, "loan_records"), table, rejects, location_root=root)
    expected = records.customer_loans_from_records(spark, small)
    assert rows_of(spark.table(table).drop("processing_timestamp").collect()) == rows_of(
        expected.drop("processing_timestamp").collect()
    )
    assert rows_of(spark.table(rejects).collect()) == rows_of(records.reject_loan_records(spark, small).collect())


def test_text_files_numbered_like_the_table(spark, small):
    """Landed lines written as text files read back with the same file names and line numbers."""
    root = tempfile.mkdtemp(prefix="loanrisk-text-")
    staging = os.path.join(root, "staging")
    landed = read_loan_lines(spark, small)
    (
        landed.repartition("source_file")
        .sortWithinPartitions("source_file", "line_no")
        .select("source_file", "value")
        .write.partitionBy("source_file")
        .text(staging)
    )
    back = read_text_lines(spark, staging, root=staging).select(
        F.regexp_replace(F.regexp_extract("source_file", "^source_file=([^/]*)/", 1), "%2F", "/").alias("source_file"),
        "line_no",
        "value",
    )
    assert rows_of(back.collect()) == rows_of(landed.collect())


def test_pinned_processing_time(spark, small):
    table, rejects = _names()
    as_of = dt.datetime(2024, 12, 31, 23, 59, 58)
    jobs.run_customer_table_job(
        spark, table_path(small, "loan_lines"), table, rejects,
        location_root=tempfile.mkdtemp(prefix="loanrisk-tables-"), as_of=as_of,
    )
    stamps = {r.processing_timestamp for r in spark.table(table).select("processing_timestamp").distinct().collect()}
    assert stamps == {as_of}


def test_line_numbers_across_splits(spark):
    """One file read as many splits still numbers its lines 1..n in file order."""
    folder = tempfile.mkdtemp(prefix="loanrisk-split-")
    # made-up lines of varying length for the test
    texts = [f"{i},c{i % 97},{i * 1.5:.2f},5.0,12,2024-01-01" + "x" * (i % 13) for i in range(1, 60001)]
    with open(os.path.join(folder, "big.csv"), "w") as out:
        out.write("\n".join(texts) + "\n")
    with open(os.path.join(folder, "small.csv"), "w") as out:
        out.write("a\nb\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        lines = read_text_lines(spark, folder, root=folder)
        assert lines.rdd.getNumPartitions() > 10
        got = {(r.source_file, r.line_no): r.value for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {("big.csv", i + 1): t for i, t in enumerate(texts)}
    expected.update({("small.csv", 1): "a", ("small.csv", 2): "b"})
    assert got == expected


def test_json_lines_are_objects_with_twelve_keys(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="loanrisk-json-"), "summaries")
    jobs.run_json_summaries_job(spark, table_path(small, "loan_lines"), out)
    objects = [json.loads(r.value) for r in spark.read.text(out).collect()]
    expected = {r.customer_id: r for r in lines.customer_loans_flat(spark, small).collect()}
    assert len(objects) == len(expected)
    keys = [f.name for f in jobs.JSON_SUMMARY.fields]
    for obj in objects:
        assert sorted(obj) == sorted(keys)
        row = expected[obj["customer_id"]]
        assert obj["total_loans"] == row.total_loans and obj["avg_risk_score"] == row.avg_risk_score
        assert isinstance(obj["low_risk_loans"], int) and isinstance(obj["processing_timestamp"], str)
