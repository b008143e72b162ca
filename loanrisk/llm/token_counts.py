"""Token counts of whole texts, remembered by content so that no text is encoded twice.

A count is stored under two digests: one of the text as the tokenizer reads it
and one of the tokenizer itself, so another model or library version never
finds the counts of this one.  A run looks up each distinct text once, encodes
those without a count and appends their counts to the store.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored

COUNTS_SCHEMA = "tokenizer binary, content binary, n_tokens long"
SPACE_MARK = "▁"


@functools.lru_cache(maxsize=2)
def _model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def tokenizer_digest(proto: bytes) -> bytes:
    """Digest of a tokenizer version: the library's version and the model file."""
    return hashlib.sha256(sentencepiece.__version__.encode() + b"\n" + proto).digest()


def normalised(text: Column, proto: bytes) -> Column:
    """The text as the tokenizer reads it: null is empty, and a space is the mark that stands for one."""
    text = F.coalesce(text, F.lit(""))
    read = _model(proto).normalize
    return F.translate(text, SPACE_MARK, " ") if read(f"a{SPACE_MARK * 2}b") == read("a  b") else text


def token_counts(docs: DataFrame, model_path: str, counts_path: str) -> DataFrame:
    """One row per document with doc_id, n_bytes (UTF-8) and n_tokens, without begin and end tokens.

    ``counts_path`` is the folder of stored counts; it is created if absent and
    only ever appended to.  A null text counts as empty and has no tokens.  Rows
    with a null or repeated doc_id each come back; other columns are ignored.
    """
    spark = docs.sparkSession
    proto = Path(model_path).read_bytes()
    version = F.lit(tokenizer_digest(proto))
    spark.createDataFrame([], COUNTS_SCHEMA).write.mode("ignore").parquet(counts_path)
    known = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).where(F.col("tokenizer") == version)
    known = known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    content = F.unhex(F.sha2(normalised(F.col("text"), proto), 256)).alias("content")
    source = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("source")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = stored(docs.select("doc_id", source, size, content), "text-digests")
    # One document stands for all with its text, so each text is moved and encoded once at most.
    contents = rows.groupBy("content").agg(F.min("source").alias("source"))
    contents = stored(contents.join(known, "content", "left"), "text-contents")
    misses = contents.where("n_tokens IS NULL").select("content", "source")
    texts = docs.select(content, source, "text").join(misses, ["content", "source"], "left_semi")
    texts = texts.dropDuplicates(["content", "source"]).select("content", "text")

    model = spark.sparkContext.broadcast(proto)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _model(model.value).encode
        for batch in batches:
            counts = pa.array((len(encode(text.as_py() or "")) for text in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["content", "n_tokens"])

    new = stored(texts.mapInArrow(count, "content binary, n_tokens long"), "new-token-counts")
    new.select(version.alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(counts_path)
    counts = contents.where("n_tokens IS NOT NULL").select("content", "n_tokens").union(new)
    return rows.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
