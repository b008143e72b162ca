"""Packing of documents into fixed-length training sequences: best-two-fit.

A sequence is filled greedily with the longest pieces that fit.  Then its
smallest piece gives way to two unpacked ones if they fill the widened gap
more tightly.  Pieces of one length are interchangeable, so the plan is made
on the counts per length alone, at most one number per token of capacity: it
costs the same for any corpus.  Spark then deals the pieces to the planned
places by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.byte_tokens import byte_tokens
from loanrisk.llm.storage import stored

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank_in_part long"
Pattern = tuple[list[int], int]


def _best_two(free: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum of at most ``room``."""
    lengths = np.flatnonzero(free[:room])
    if not len(lengths):
        return None
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    # A length cannot be its own partner if only one such piece is left.
    at -= (at >= 0) & (lengths[at] == lengths) & (free[lengths] < 2)
    sums = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(sums.argmax())
    return (int(lengths[best]), int(lengths[at[best]])) if sums[best] else None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns of lengths and how many sequences follow each, for ``counts`` pieces per length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns: list[Pattern] = []
    while left.any():
        free, room, filled = left.copy(), capacity, []
        while room and len(fitting := np.flatnonzero(free[: room + 1])):
            length = int(fitting[-1])
            n = int(min(free[length], room // length))
            filled += [length] * n
            free[length] -= n
            room -= n * length
        if room and len(filled) > 1:
            pair = _best_two(free, room + filled[-1])
            if pair and sum(pair) > filled[-1]:
                filled = [*filled[:-1], *pair]
        used = Counter(filled)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
        patterns.append((filled, times))
    return patterns


def places(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """Runs of places, sorted by length and rank: pieces of ``length`` from ``rank`` on go to
    consecutive sequences from ``sequence`` on, at ``offset``."""
    rows, taken, sequence = [], Counter(), 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T, strict=True))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document's ids and end id.

    Only longer documents are cut; the first piece takes what does not fill a
    whole one.  rank_in_part counts pieces of one length within the task.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = byte_tokens(spec.value), Counter()
        end = np.array([end_id], model.dtype).tobytes()
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 500):
                doc_ids, texts, parts = (c.to_pylist() for c in batch.slice(at, 500).columns)
                for doc_id, data, part in zip(doc_ids, model.encode(texts), parts, strict=True):
                    ids = np.frombuffer(data + end, model.dtype).astype("<u4")
                    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b]), part, seen[b - a]))
                        seen[b - a] += 1
            if rows:
                names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
                types = [pa.int32() if " int" in c else pa.int64() for c in PIECE_SCHEMA.split(", ")]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  A null or empty text is its end id alone.  Repeated
    rows are packed each for itself, and a null doc_id stays null.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = stored(
        per_part.select("length", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "ranks"
    )
    # One row per length: at most ``capacity`` of them.
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = places(plan_sequences(counts, capacity))
    # Length and rank in one number, in the order of the plan.
    shift = max([1, *counts.values()]) + 1
    starts = plan["length"] * shift + plan["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            at = np.searchsorted(starts, batch.column("length").to_numpy(zero_copy_only=False) * shift + rank, "right") - 1
            sequence = plan["sequence"][at] + rank - plan["rank"][at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(plan["offset"][at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(per_part, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank_in_part")).alias("rank")
    )
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
