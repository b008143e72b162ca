"""Token ids in length-delimited binary records, with an offset index for shuffled reads.

A record is

    length    8 bytes, of the payload
    checksum  4 bytes, masked CRC-32 of the length bytes
    payload   doc_id (8 bytes, signed), then the token ids
    checksum  4 bytes, masked CRC-32 of the payload
    newline   1 byte

all little-endian.  Ids take two bytes if the vocabulary allows, else four; the
folder name says which (``ids-u2`` or ``ids-u4``).  Files hold the documents in
ascending doc_id order, and so do their names.  Spark's text writer commits the
files, so retried or speculative tasks leave no second copy, on any file system
that Spark can write.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.byte_tokens import byte_tokens

_LENGTH, _CHECKSUM, _DOC_ID = "<Q", "<I", "<q"
INDEX_SCHEMA = "file string, offset long, length long, doc_id long, file_start long, n_tokens long, ids_crc32 long"


def masked_crc32(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that checksums of data that holds checksums stay strong."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        (length, struct.pack(_CHECKSUM, masked_crc32(length)), payload, struct.pack(_CHECKSUM, masked_crc32(payload)), b"\n")
    )


def frames(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and payload of each record; a damaged or cut file raises ValueError."""
    at = 0
    while at < len(content):
        head = content[at : at + 12]
        if len(head) < 12 or struct.unpack(_CHECKSUM, head[8:])[0] != masked_crc32(head[:8]):
            raise ValueError(f"damaged record length at byte {at}")
        end = at + 12 + struct.unpack(_LENGTH, head[:8])[0]
        payload = content[at + 12 : end]
        if len(content) < end + 5 or struct.unpack(_CHECKSUM, content[end : end + 4])[0] != masked_crc32(payload):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at = end + 5


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, records_per_file: int = 10_000) -> None:
    """Encode every whole text, end it with ``end_id`` and write the records below ``path``.

    A null or empty text is a record of ``end_id`` alone.  Rows without a doc_id
    cannot be addressed and get no record; repeated doc_ids get one each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    dtype = byte_tokens(spec.value).dtype
    end = np.array([end_id], dtype).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_tokens(spec.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                ids = model.encode(part.column(1).to_pylist())
                rows = [frame(struct.pack(_DOC_ID, d) + x + end) for d, x in zip(part.column(0).to_pylist(), ids, strict=True)]
                # The last newline is the text writer's own line end.
                yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in rows], pa.binary())], names=["record"])

    ordered = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    records = ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
    records.write.option("maxRecordsPerFile", records_per_file).text(f"{path}/ids-{dtype.str[1:]}")


def _id_dtype(file: str) -> np.dtype:
    return np.dtype("<u4" if "/ids-u4/" in file else "<u2")


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").option("recursiveFileLookup", "true")
    return files.load(path).select("path", "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents as written: doc_id and ids (array of int), checksums verified."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = [(struct.unpack(_DOC_ID, p[:8])[0], p[8:]) for _, p in frames(content.as_py())]
                for at in range(0, len(rows), 1000):
                    ids = [np.frombuffer(x, _id_dtype(file)).astype(np.int32) for _, x in rows[at : at + 1000]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([d for d, _ in rows[at : at + 1000]], pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                        names=["doc_id", "ids"],
                    )

    return _files(spark, path).mapInArrow(decode, "doc_id long, ids array<int>")


def write_offset_index(spark: SparkSession, path: str, index_path: str) -> None:
    """Read the files once and write where each document's record lies.

    file, offset and length lead a shuffled reader to the record without
    touching its neighbours; file_start counts the ids before it in its file,
    and ids_crc32 is taken over the ids as 32-bit integers.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, start = [], 0
                for at, payload in frames(content.as_py()):
                    ids = np.frombuffer(payload, _id_dtype(file), offset=8)
                    crc = zlib.crc32(ids.astype("<u4"))
                    rows.append((file, at, len(payload) + 17, struct.unpack(_DOC_ID, payload[:8])[0], start, len(ids), crc))
                    start += len(ids)
                if rows:
                    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    _files(spark, path).mapInArrow(index, INDEX_SCHEMA).write.parquet(index_path)


def document_starts(index: DataFrame) -> DataFrame:
    """Index rows with ``start``: the ids of all documents before each one.

    The running sum over files sees one small row per file, not per document.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("in_file"))
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before"))
    return index.join(files, "file").withColumn("start", F.col("before") + F.col("file_start")).drop("before")
