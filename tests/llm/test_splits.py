"""Training samples: the same rows as by ranking whole classes, without ranking them."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanrisk.llm.splits import sample_per_class


def test_sample_equals_the_first_of_each_whole_class(spark):
    label = F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 3 == 0, "some").otherwise("hot")
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), label.alias("lang"))
    whole = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    expected = rows.withColumn("n", F.row_number().over(whole)).where("n <= 700").drop("n")
    got = sample_per_class(rows, "lang", 700)
    assert sorted(got.select("doc_id", "lang").collect()) == sorted(expected.collect())
    assert got.groupBy("lang").count().orderBy("lang").collect() == [("hot", 700), ("rare", 600), ("some", 700)]


def test_sample_of_nothing_and_of_rows_without_id(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a")], "doc_id long, lang string")
    assert sample_per_class(rows, "lang", 2).count() == 2
    assert sample_per_class(rows.limit(0), "lang", 2).count() == 0
