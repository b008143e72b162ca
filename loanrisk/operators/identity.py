"""Customer id spellings that name the same borrower.

The normal form of an id is its Unicode compatibility form (NFKC, so
full-width digits become ASCII), stripped of white space at both ends
(no-break space included) and of leading zeros; an id of only zeros becomes
``0``.  Spark has no NFKC function, so only ids with a non-ASCII character go
through a vectorised pandas UDF, and only once per distinct raw id; ASCII
ids are already in NFKC form.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from loanrisk.functions.numbers import WHITE_SPACE
from loanrisk.sinks import shared_work_dir

_ASCII_ONLY = "^[\\x00-\\x7F]*$"


@pandas_udf(T.StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC form of each text."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t))


def _strip_and_unpad(text: Column) -> Column:
    stripped = F.regexp_replace(text, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    unpadded = F.regexp_replace(stripped, "^0+", "")
    return F.when((unpadded == "") & (stripped != ""), F.lit("0")).otherwise(unpadded)


def with_normal_ids(raw_ids: DataFrame, column: str = "customer_id") -> DataFrame:
    """Adds ``normal_id`` to a frame of distinct raw ids."""
    ascii_ids = raw_ids.where(F.col(column).rlike(_ASCII_ONLY)).withColumn("_nfkc", F.col(column))
    other_ids = raw_ids.where(~F.col(column).rlike(_ASCII_ONLY)).withColumn("_nfkc", nfkc(F.col(column)))
    both = ascii_ids.unionByName(other_ids)
    return both.withColumn("normal_id", _strip_and_unpad(F.col("_nfkc"))).drop("_nfkc")


def id_variants(valid: DataFrame) -> DataFrame:
    """Normal ids spelled in two or more raw ways, with the spellings and their loans.

    Loans are first counted per raw id (partial aggregation, one row per
    spelling) and materialised once in the shared checkpoint folder, so the
    normalisation and the final grouping see only distinct spellings and the
    lines are parsed once; the spellings of one borrower are few.
    """
    shared_work_dir(valid.sparkSession)
    per_raw = valid.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_loans")).checkpoint(eager=True)
    normal = with_normal_ids(per_raw)
    grouped = normal.where(F.col("normal_id") != "").groupBy("normal_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("customer_id")).alias("raw_ids"),
        F.sum("_loans").alias("valid_loans"),
    )
    return grouped.where(F.col("variants") >= 2).select(
        "normal_id", "variants", "raw_ids", F.col("valid_loans").cast("bigint").alias("valid_loans")
    )
