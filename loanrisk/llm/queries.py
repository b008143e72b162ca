"""Named queries over the tables of a corpus folder; each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import exact_dedup, language, main_text, metric_search, near_dedup, packing, quality, repeats, token_counts, token_files, word_pieces
from loanrisk.llm.storage import new_folder


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def token_record_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as binary token records and report each one's place and checksum from the files."""
    path = new_folder(spark, "token-records")
    token_files.write_token_files(documents(spark, sf_dir), path, tokenizer("byte_bpe_50k.json"))
    token_files.write_offset_index(spark, path, f"{path}-index")
    index = token_files.document_starts(spark.read.parquet(f"{path}-index"))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, sf_dir), tokenizer("byte_bpe_50k.json"))


def duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and which one stays."""
    return exact_dedup.duplicate_groups(documents(spark, sf_dir))


def word_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the lower-casing word tokenizer; digests of both."""
    return word_pieces.encoding_digests(documents(spark, sf_dir), tokenizer("word_bpe_49k.json"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, sf_dir)
    return quality.score_quality(docs, quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the declared languages of those that are not held out."""
    docs = documents(spark, sf_dir)
    return language.identify_languages(docs, language.fit_languages(docs))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner product, in 1/256 steps."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    vectors = rows.where(finite).select("vec_id", steps)
    return metric_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which one stays."""
    return near_dedup.near_duplicates(documents(spark, sf_dir), words=4, percent=80)


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is left without 400-byte strings that occur twice in the corpus."""
    left = repeats.remove_repeats(documents(spark, sf_dir))
    # A cut can fall inside a character; what is left of it shows as a replacement mark.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text")
    return left.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def document_token_counts(spark: SparkSession, sf_dir: str, most: int = 4096) -> DataFrame:
    """Tokens of every document, and which have more than a model takes at once."""
    counts = token_counts.token_counts(documents(spark, sf_dir), tokenizer("piece_bpe_32k.model"), new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > most)
