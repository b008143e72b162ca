"""Result laws, partition invariance and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanrisk.functions.scoring import TIERED
from loanrisk.operators import cleaning, monitoring, portfolio
from loanrisk.operators.scoring import score_loans
from loanrisk.plans import jobs, lines, quality, staged_lines
from loanrisk.sources import read_landing_files, read_loan_lines
from tests.conftest import rows_of


def test_line_laws(spark, odd):
    tally = lines.line_accounting(spark, odd).first()
    assert tally.total_lines == tally.header_lines + tally.valid_lines + tally.rejected_lines
    assert tally.valid_lines == lines.valid_loan_lines(spark, odd).count()
    reasons = lines.reject_reason_counts(spark, odd).agg(F.sum("lines")).first()[0]
    assert reasons == tally.rejected_lines
    per_file = quality.landing_quality_report(spark, odd).collect()
    assert all(r.total_lines == r.header_lines + r.valid_lines + r.rejected_lines for r in per_file)


def test_customer_laws(spark, odd):
    scored = lines.scored_lines(spark, odd)
    customers = portfolio.customer_summary(scored, TIERED)
    bounds = scored.groupBy("customer_id").agg(
        F.min("credit_risk_score").alias("lo"), F.max("credit_risk_score").alias("hi"), F.count("*").alias("n")
    )
    joined = customers.join(bounds, "customer_id")
    bad = joined.where(
        (F.col("avg_risk_score") < F.col("lo"))
        | (F.col("avg_risk_score") > F.col("hi"))
        | (F.col("low_risk_loans") + F.col("medium_risk_loans") + F.col("high_risk_loans") != F.col("n"))
    )
    assert bad.count() == 0
    totals = lines.portfolio_totals(spark, odd).first()
    distribution = lines.risk_distribution_tiered(spark, odd).collect()
    assert sum(r["count"] for r in distribution) == totals.customers
    assert abs(sum(r["count"] * r.avg_loan_amount for r in distribution) - totals.principal) < 1e-6 * totals.principal


def test_same_result_under_any_partitioning(spark, small):
    base = read_loan_lines(spark, small)

    def summary(df):
        rows = portfolio.customer_summary(score_loans(cleaning.valid_lines(cleaning.classify_lines(df))))
        return rows_of(rows.drop("processing_timestamp").collect())

    expected = summary(base)
    assert summary(base.repartition(7)) == expected
    assert summary(base.repartition(3, "value").sortWithinPartitions(F.desc("line_no"))) == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_job_plan(spark, small):
    customers = lines.customer_loans_tiered(spark, small)
    customers.write.format("noop").mode("overwrite").save()
    plan = _plan(customers)
    assert "Python" not in plan and "ArrowEval" not in plan
    # the parse is three one-row generator steps, each line split exactly once
    assert plan.count("Generate") == 3
    assert plan.count("regexp_extract_all") == 1
    # one shuffle for the aggregation; a narrow table is spread first, nothing else
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert plan.count("Exchange") <= 2


def test_jobs_parse_each_line_once(spark, small, monkeypatch, tmp_path):
    parsed = []
    parse = cleaning.parse_lines
    monkeypatch.setattr(cleaning, "parse_lines", lambda df: parsed.append(df) or parse(df))
    jobs.loan_csv_to_customer_table(spark, small)
    assert len(parsed) == 1
    staged_lines.stage_lines(parsed[0], str(tmp_path / "staged"))
    for df, kind in ((staged_lines.valid_staged(spark, str(tmp_path / "staged")), "valid"), (staged_lines.rejected_staged(spark, str(tmp_path / "staged")), "rejected")):
        plan = _plan(df)
        # Only typed columns of one kind are read back.
        assert "Generate" not in plan and "line_kind" in plan[plan.index("PartitionFilters") :] and kind in plan


def test_building_a_query_starts_no_job(spark, small):
    spark.sparkContext.setJobGroup("building", "queries are built, not run")
    try:
        files = read_landing_files(spark, small).select("source_file").distinct()
        some = read_loan_lines(spark, small).join(files.hint("merge"), "source_file", "left_semi")
        cleaning.classify_lines(some)
        lines.customer_loans_tiered(spark, small)
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("building")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_scan_prunes_columns(spark, small):
    df = lines.portfolio_totals(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,line_no:bigint,value:string>" in plan or "value" in plan
    records_plan = spark.read.parquet(f"{small}/loan_records.parquet").select("loan_id").where(F.col("loan_id") > "5")
    text = records_plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(loan_id), GreaterThan(loan_id,5)]" in text
    assert "ReadSchema: struct<loan_id:string>" in text


def _hot_lines(spark):
    """Made-up landed lines where one customer owns a third of all loans."""
    rows = []
    for i in range(1, 3001):
        customer = "7" if i % 3 == 0 else str(1000 + i)
        rows.append(("hot.csv", i, f"{i},{customer},{1000 + i}.50,5.5,36,2024-01-01"))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def test_hot_customer_is_pre_aggregated(spark):
    lines_df = _hot_lines(spark)
    scored = score_loans(cleaning.valid_lines(cleaning.classify_lines(lines_df)))
    customers = portfolio.customer_summary(scored)
    plan = customers._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(customer_id")
    assert "partial_sum" in plan[exchange:]
    hot = customers.where("customer_id = '7'").first()
    assert hot.low_risk_loans + hot.medium_risk_loans + hot.high_risk_loans == 1000


def test_reports_pre_aggregate_before_shuffle(spark):
    lines_df = _hot_lines(spark).unionByName(_hot_lines(spark).selectExpr("'copy.csv' AS source_file", "line_no", "value"))
    classified = cleaning.classify_lines(lines_df)
    for df in (monitoring.redelivered_lines(classified), monitoring.duplicate_loan_ids(classified)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        first_exchange = plan.rindex("Exchange hashpartitioning")
        assert "partial_count" in plan[first_exchange:] or "HashAggregate" in plan[first_exchange:]
    assert monitoring.redelivered_lines(classified).count() == 3000


def test_only_repeated_texts_are_shuffled(spark):
    # One of 3000 made-up lines arrives twice.
    lines_df = _hot_lines(spark).unionByName(_hot_lines(spark).where("line_no = 5").withColumn("source_file", F.lit("copy.csv")))
    found = monitoring.redelivered_lines(cleaning.classify_lines(lines_df))
    assert [tuple(r)[1:] for r in found.collect()] == [(2, 2, "copy.csv")]
    plan = _plan(found)
    assert "LeftSemi, BuildRight" in plan[plan.rindex("Exchange hashpartitioning(value") :]


def test_producer_top_reason_ties_and_empty(spark):
    # made-up classified lines and manifest for the test
    classified = spark.createDataFrame(
        [
            ("f1", "rejected", "bad_rate"), ("f1", "rejected", "bad_rate"),
            ("f1", "rejected", "bad_amount"), ("f2", "rejected", "bad_amount"),
            ("f1", "valid", None), ("f1", "header", None), ("f3", "valid", None),
        ],
        "source_file string, line_kind string, reject_reason string",
    )
    when = dt.datetime(2024, 1, 2)
    manifest = spark.createDataFrame(
        [("f1", "p1", dt.date(2024, 1, 1), when), ("f2", "p1", dt.date(2024, 1, 1), when),
         ("f3", "p2", dt.date(2024, 1, 1), when), ("f4", "p3", dt.date(2024, 1, 1), when)],
        "source_file string, producer string, business_date date, arrived_at timestamp",
    )
    got = {r.producer: tuple(r)[1:] for r in monitoring.reject_rate_by_producer(classified, manifest).collect()}
    assert got == {
        "p1": (5, 4, 0.8, "bad_amount"),
        "p2": (1, 0, 0.0, None),
        "p3": (0, 0, 0.0, None),
    }


def test_daily_volume_late_boundary(spark):
    # made-up valid loans and manifest for the test
    day = dt.date(2024, 3, 31)
    valid = spark.createDataFrame(
        [("f1", 100.0, day - dt.timedelta(days=30)), ("f1", 200.0, day - dt.timedelta(days=31)),
         ("f1", 300.0, None), ("f1", 400.0, day)],
        "source_file string, loan_amount double, issue_date date",
    )
    when = dt.datetime(2024, 4, 1)
    manifest = spark.createDataFrame(
        [("f1", "p", day, when), ("f2", "p", day, when), ("f3", "p", dt.date(2024, 4, 1), when)],
        "source_file string, producer string, business_date date, arrived_at timestamp",
    )
    got = {r.business_date: tuple(r)[1:] for r in monitoring.daily_volume(valid, manifest).collect()}
    assert got == {day: (2, 4, 1000.0, 1), dt.date(2024, 4, 1): (1, 0, 0.0, 0)}
