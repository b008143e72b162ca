"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again before the next one, so a stage
can be inspected, and repeated without those before it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm import exact_dedup, near_dedup, packing, quality, repeats
from loanrisk.llm.queries import tokenizer
from loanrisk.llm.storage import stored

# Repeated passages of so many words are cut.
PASSAGE_WORDS = 51


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects, null and empty texts among them.

    Repeated rows are judged alike.
    """
    return quality.good_documents(docs, quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as a struct with a number of its own, as a doc_id can be null or occur twice.

    The number is the row's place in the Parquet files that it is read from, so the
    texts are not written again.  Rows from elsewhere, or several from one place,
    are written with their numbers, since computing those again may give others.
    """
    doc = F.struct("*").alias("doc")
    try:
        placed = docs.select(doc, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        placed = None
    if placed is not None:
        files = placed.groupBy("file").agg(F.count("*").alias("n"), F.count_distinct("place").alias("places"))
        # One row per file, however many documents there are.
        files = stored(files.withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long")), "files")
        if files.where("n > places").isEmpty():
            numbers = F.broadcast(files.select("file", F.shiftleft("number", 32).alias("number")))
            return placed.join(numbers, "file").select((F.col("number") + F.col("place")).alias("row"), "doc")
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), doc), "numbered")


def _first_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """One document of each group: the first in the given order, then by doc_id with nulls last."""
    doc_id = F.col("doc.doc_id")
    places = rows.select("row", F.struct(*order, doc_id.isNull(), doc_id, "row").alias("place"))
    first = groups.join(places, "row").groupBy("group").agg(F.min("place").alias("place"))
    return rows.join(first.select("place.row"), "row", "left_semi").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: the longest, of several the one with the smallest doc_id.

    Null counts as an empty text.  One of repeated rows stays.
    """
    rows = _numbered(docs)
    groups = exact_dedup.duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return _first_of_each(rows, groups.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")), -F.coalesce(F.length("doc.text"), F.lit(0)))


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    Documents without words resemble nothing, so all of them stay.
    """
    rows = _numbered(docs)
    groups = near_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return _first_of_each(rows, groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than fifty words that occur in more than one place out of the texts.

    Null and empty texts stay as they are.  Rows with the same text lose what they share.
    """
    left = repeats.remove_repeated_runs(docs, PASSAGE_WORDS)
    text = F.coalesce("kept", "doc.text")
    changed = {"text": text, "n_chars": F.when(F.col("kept").isNotNull(), F.length("kept")).otherwise(F.col("doc.n_chars"))}
    return left.select(*[changed.get(c, F.col("doc")[c]).cast(t).alias(c) for c, t in docs.dtypes])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens; a null or empty one takes one token, its end."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near-duplicates", keep_one_version),
    ("repeated passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
