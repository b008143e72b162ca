"""The fixed split of documents into training and held-out rows, and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from; false for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, chosen by the hash of doc_id, so the same rows on any cluster.

    Only rows whose hash is low enough for the size of their class are ranked: about
    twice as many as are wanted, however large the class is.
    """
    place = F.xxhash64("doc_id")
    share = (place / F.lit(2.0**64)) + 0.5
    sizes = rows.groupBy(label).agg(F.count("*").alias("_size"))
    near = rows.join(F.broadcast(sizes), label).where(share * F.col("_size") <= 2 * most + 100).drop("_size")
    first = Window.partitionBy(label).orderBy(place, "doc_id")
    return near.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= most).drop("_place")
