"""Exact deduplication of texts that differ in white space at most.

Rows are grouped by a 128-bit hash of the text without white space.  Within a
group the smallest and the largest text are compared byte by byte: if they are
equal, so are all between them.  Groups in which different texts share a hash
are grouped again by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"

DUPLICATE_GROUPS_SQL = r"""
WITH t AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size,
    doc_id = first_value(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id) AS kept,
    sha256(bare) AS text_sha256
FROM t
"""


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, hash_text: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document with the document that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Of equal texts
    the one with the most characters before white space was removed stays, then
    the smallest doc_id.  Null counts as empty, and all empty texts are equal.
    Rows that repeat a doc_id each count and each come back.
    """
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), bare.alias("bare"))
    texts = texts.withColumn("hash", hash_text(F.col("bare")))
    stays = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id"))["doc_id"].alias("keep_id")
    size = F.count("*").alias("group_size")
    groups = texts.groupBy("hash").agg(stays, size, (F.min("bare") != F.max("bare")).alias("mixed"))
    groups = stored(groups, "text-groups")

    rows = texts.select("doc_id", "hash", F.sha2("bare", 256).alias("text_sha256"))
    single = rows.join(groups.where("NOT mixed").drop("mixed"), "hash")
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"]
    if groups.where("mixed").isEmpty():
        return single.select(*columns)
    mixed = texts.join(groups.where("mixed").select("hash"), "hash")
    by_text = mixed.join(mixed.groupBy("hash", "bare").agg(stays, size), ["hash", "bare"])
    by_text = by_text.withColumn("text_sha256", F.sha2("bare", 256))
    return single.select(*columns).unionByName(by_text.select(*columns))
