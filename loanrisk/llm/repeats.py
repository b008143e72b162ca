"""Removal of long byte strings that occur more than once in a corpus.

All strings of ``length`` bytes that could be equal are brought together first:
a string belongs to the smallest hash of the shorter grams in it, so equal ones
meet under one key wherever they start.  Neighbouring strings mostly share
their key and travel as one slice of text.

Where slices meet, their suffixes are sorted, and compared by prefix polynomial
hashes: suffixes that agree in their first ``length`` bytes become neighbours.
Binary search over the same hashes finds how far two neighbours go on agreeing,
and the bytes themselves are then compared once, so that no hash collision
removes anything.

Repeated runs of words are found in the same way, in texts spelled with a code of
fixed length for each word.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored
from loanrisk.llm.worker_memory import keep_only, releasing

GRAM_SHARE = 0.32
BASE = 0x5851F42D4C957F2D
_FLUSH_BYTES = 1 << 20
# Letters of scripts without spaces between words; each counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")
_CODE_BYTES = 8
_MAX_CACHED = 500_000
_RANGE = "doc_id long, text_hash long, start int, end int"


class PrefixHashes:
    """Polynomial hashes of any substring from hashes of all prefixes, modulo 2**64."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, base: int = BASE):
        powers, self.inverse = self._tables(len(data) + 1, base)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
        def table(factor: int) -> np.ndarray:
            out = np.full(n, factor, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        if base != BASE:
            return table(base), table(pow(base, -1, 1 << 64))
        if len(cls._powers) < n:
            n = max(n, 1 << 16)
            cls._powers, cls._inverse = table(base), table(pow(base, -1, 1 << 64))
        return cls._powers, cls._inverse

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of the substrings of ``length`` bytes at every start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverse[:n]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def content_digest(data: bytes) -> bytes:
    """128 bits by which bytes are matched that lie in different tasks; no two contents are known to share them."""
    return hashlib.blake2b(data, digest_size=16).digest()


def keyed_slices(data: bytes, length: int) -> list[tuple[int, int, int, bytes, bool]]:
    """Runs of string starts with one key: key, first start, end of the last string, digest of the
    slice, and whether the slice may hold the same string twice."""
    gram = max(1, int(length * GRAM_SHARE))
    if len(data) < length:
        return []
    grams = PrefixHashes(np.frombuffer(data, np.uint8)).all_of(gram)
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    width = length - gram + 1
    least = _sliding_minimum(grams, width)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    rows = []
    for a, b, key in zip(first.tolist(), [*first[1:].tolist(), len(least)], least[first], strict=True):
        end = b - 1 + length
        rows.append((int(key.astype(np.int64)), a, end, content_digest(data[a:end]), np.count_nonzero(grams[a : b - 1 + width] == key) > 1))
    return rows


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, least: int, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, known to be ``least`` and at most ``most``."""
    low, high = np.full(len(a), least), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def repeated_ranges(slices: list[bytes], length: int, base: int = BASE) -> list[tuple[int, int, int]]:
    """Parts of the slices covered by strings of ``length`` bytes that start at two places: slice, start, end."""
    sizes = np.fromiter(map(len, slices), np.int64, len(slices))
    flat = np.frombuffer(b"".join(slices), np.uint8)
    ends = np.cumsum(sizes)
    if len(flat) < length:
        return []
    hashes = PrefixHashes(flat, base)
    whole = hashes.all_of(length)
    owner = np.repeat(np.arange(len(slices)), sizes)
    inside = owner[: len(whole)] == owner[length - 1 :]
    starts = np.flatnonzero(inside)
    order = np.argsort(whole[starts], kind="stable")
    ranked = starts[order]
    same = np.flatnonzero(whole[ranked[1:]] == whole[ranked[:-1]])
    a, b = ranked[same], ranked[same + 1]
    # A pair that follows another one byte later is part of its common extension.
    partner = np.full(len(flat) + 1, -2)
    partner[a + 1] = b + 1
    head = partner[a] != b
    a, b = a[head], b[head]
    most = np.minimum(ends[owner[a]] - a, ends[owner[b]] - b)
    shared = common_extension(hashes, a, b, length, most)
    wrong = np.zeros(len(a), bool)
    for at in range(0, len(a), 4096):
        n = shared[at : at + 4096]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        differs = flat[np.repeat(a[at : at + 4096], n) + place] != flat[np.repeat(b[at : at + 4096], n) + place]
        wrong[at : at + 4096] = np.logical_or.reduceat(differs, np.cumsum(n) - n)
    covered = np.zeros(len(flat) + 1, np.int64)
    for x in (a, b):
        np.add.at(covered, x[~wrong], 1)
        np.add.at(covered, (x + shared)[~wrong], -1)
    if wrong.any():
        # Different strings share a hash: sort these by the strings themselves.
        lengths = shared[wrong] - length + 1
        suspects = np.repeat(a[wrong] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        places = defaultdict(list)
        for s in starts[np.isin(whole[starts], whole[suspects])]:
            places[flat[s : s + length].tobytes()].append(s)
        for s in (s for found in places.values() if len(found) > 1 for s in found):
            covered[s] += 1
            covered[s + length] -= 1
    inside = np.cumsum(covered)[:-1] > 0
    change = np.flatnonzero(np.r_[True, (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])])
    base_of = ends - sizes
    return [
        (int(owner[s]), int(s - base_of[owner[s]]), int(e - base_of[owner[s]]))
        for s, e in zip(change, np.r_[change[1:], len(flat)], strict=True)
        if inside[s]
    ]


def remove_ranges[T: (bytes, str)](data: T, ranges: list[tuple[int, int]]) -> tuple[T, int]:
    """What is left of ``data`` without the ranges, and how many runs were removed."""
    kept, at, runs = [], 0, 0
    last = -1
    for start, end in sorted(ranges):
        if start > last:
            runs += 1
        if start > at:
            kept.append(data[at:start])
        at = max(at, end)
        last = max(last, end)
    return data[:0].join([*kept, data[at:]]), runs


class _WordCodes(dict):
    def __missing__(self, word: str) -> str:
        digest = hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=_CODE_BYTES * 3 // 4).digest()
        self[word] = code = base64.b64encode(digest).decode()
        return code


_codes = _WordCodes()


def text_bytes(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def word_codes(text: str) -> bytes:
    """The text with each word as a code of eight letters, and nothing between them."""
    keep_only(_codes, _MAX_CACHED)
    words = _WORD.findall(text) if not text.isascii() and _HAS_UNSPACED.search(text) else text.split()
    return "".join(map(_codes.__getitem__, words)).encode()


def remove_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """What is left of ``text`` without the words in these ranges of its codes, and the white space after them."""
    starts = [*(m.start() for m in _WORD.finditer(text)), len(text)]
    return remove_ranges(text, [(starts[-(-a // _CODE_BYTES)], starts[b // _CODE_BYTES]) for a, b in ranges])[0]


def repeated_parts(
    docs: DataFrame, length: int = 400, most_slices: int = 1000, spell: Callable[[str], bytes] = text_bytes
) -> DataFrame:
    """Byte ranges of each text, as ``spell`` writes it, covered by strings that also start elsewhere.

    docs has doc_id, text and text_hash; returns doc_id, text_hash, start and end,
    with overlaps.  A key with more than ``most_slices`` different slices is dealt
    out by string instead of by key, so no task gathers a very common passage.
    """

    def slice_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                rows = []
                for doc_id, text, text_hash in zip(*(c.to_pylist() for c in whole.slice(at, 500).columns), strict=True):
                    rows += [(doc_id, text_hash, *r) for r in keyed_slices(spell(text or ""), length)]
                if rows:
                    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
                    names = ["doc_id", "text_hash", "key", "start", "end", "content", "twice"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    schema = f"{_RANGE.replace('start', 'key long, start')}, content binary, twice boolean"
    slices = stored(docs.select("doc_id", "text", "text_hash").mapInArrow(releasing(slice_keys), schema), "slices")
    content = F.xxhash64("content")
    keys = slices.groupBy("key").agg(
        F.count("*").alias("n"), (F.max("twice") | (F.min(content) != F.max(content))).alias("mixed"), F.max("twice").alias("twice")
    )
    keys = stored(keys.where("n > 1 OR twice").select("key", "mixed"), "shared-keys")
    slices = stored(slices.drop("twice").join(keys, "key"), "shared-slices")
    place = F.min(F.struct("doc_id", "text_hash", "start", "end")).alias("place")
    contents = stored(slices.groupBy("key", "content").agg(F.count("*").alias("n"), place, F.first("mixed").alias("mixed")), "contents")
    copies = contents.where("n > 1").select("key", "content")
    copied = slices.join(copies, ["key", "content"]).select("doc_id", "text_hash", "start", "end")

    # One slice of each content is compared with the others of its key.
    mixed = contents.where("mixed")
    common = mixed.groupBy("key").agg((F.count("*") > most_slices).alias("common"))
    cuts = mixed.join(stored(common, "common-keys"), "key").select("place.*", F.struct("key", "start", "end", "common").alias("cut"))
    cuts = cuts.groupBy("doc_id", "text_hash").agg(F.collect_list("cut").alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                rows = []
                for doc_id, text_hash, text, cuts in zip(*(c.to_pylist() for c in whole.slice(at, 200).columns), strict=True):
                    data = spell(text)
                    rows += [(doc_id, text_hash, c["start"], c["key"], c["common"], data[c["start"] : c["end"]]) for c in cuts]
                if rows:
                    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
                    names = ["doc_id", "text_hash", "start", "key", "common", "data"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    texts = docs.dropDuplicates(["doc_id", "text_hash"]).join(cuts, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "cuts")
    texts = stored(texts.mapInArrow(releasing(cut), "doc_id long, text_hash long, start int, key long, common boolean, data binary"), "slice-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; some megabytes of whole keys are compared at a time."""
        waiting: list[tuple] = []
        size = 0

        def found() -> pa.RecordBatch:
            ranges = repeated_ranges([r[4] for r in waiting], length)
            rows = [(*waiting[i][:2], waiting[i][2] + s, waiting[i][2] + e) for i, s, e in ranges]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "start", "end"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > _FLUSH_BYTES and row[3] != waiting[-1][3]:
                    yield found()
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4])
        if waiting:
            yield found()

    rare = texts.where("NOT common").select("doc_id", "text_hash", "start", "key", "data")
    compared = rare.repartition("key").sortWithinPartitions("key").mapInArrow(releasing(compare), _RANGE)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, start, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digests = [content_digest(data[at : at + length]) for at in range(len(data) - length + 1)]
                n = len(digests)
                places = pa.array(np.arange(start, start + n, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, doc_id)), pa.array(np.full(n, text_hash)), places, pa.array(digests, pa.binary())],
                    names=["doc_id", "text_hash", "start", "string"],
                )

    often = texts.where("common").select("doc_id", "text_hash", "start", "data")
    if often.isEmpty():
        return copied.union(compared)
    each = often.mapInArrow(releasing(strings), "doc_id long, text_hash long, start int, string binary")
    again = stored(each.groupBy("string").count().where("count > 1").drop("count"), "common-strings")
    each = each.join(again, "string").select("doc_id", "text_hash", "start", (F.col("start") + length).alias("end"))
    return copied.union(compared).union(each)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as structs with doc_id, text and text_hash, by which their ranges are matched.

    A null id would match nothing; any number does in its place, as equal texts lose the same.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id")
    rows = docs.select(F.struct("*").alias("doc"), doc_id, F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("text_hash", F.xxhash64("text"))


def _ranges(rows: DataFrame, length: int, most_slices: int, spell: Callable[[str], bytes] = text_bytes) -> DataFrame:
    """The repeated parts of each text as one list, with start and end packed into one number."""
    parts = repeated_parts(rows, length, most_slices, spell)
    bounds = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))
    return stored(parts.groupBy("doc_id", "text_hash").agg(F.collect_set(bounds).alias("ranges")), "ranges")


def _unpacked(ranges: list[int] | None) -> list[tuple[int, int]]:
    return [(r >> 32, r & 0xFFFFFFFF) for r in ranges or []]


def remove_repeated_runs(docs: DataFrame, words: int, most_slices: int = 1000) -> DataFrame:
    """Texts without any run of ``words`` words that also starts elsewhere in the corpus.

    Returns doc (all columns of the document, as one struct) and kept (the text
    left; null if nothing was removed).  White space between words does not count.
    """

    @F.arrow_udf("string")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = zip(texts, ranges, strict=True)
        return pa.array([remove_words(t.as_py(), _unpacked(r.as_py())) if r.is_valid else None for t, r in pairs], pa.string())

    rows = _keyed(docs)
    ranges = _ranges(rows.drop("doc"), words * _CODE_BYTES, most_slices, word_codes)
    joined = rows.join(ranges, ["doc_id", "text_hash"], "left")
    return joined.select("doc", remove("text", "ranges").alias("kept"))


def remove_repeats(docs: DataFrame, length: int = 400, most_slices: int = 1000) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts elsewhere in the corpus.

    Returns doc (all columns of the document, as one struct), kept (the bytes
    left), n_bytes, n_removed and n_spans.  Texts are judged as they came in, not
    by what is left of others.  Null counts as empty.  Repeated rows repeat each
    other's strings and lose them.
    """

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, bounds in zip(texts, ranges, strict=True):
            data = text.as_py().encode("utf-8", "replace")
            kept, runs = remove_ranges(data, _unpacked(bounds.as_py()))
            rows.append((kept, len(data), len(data) - len(kept), runs))
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        arrays = [pa.array(c, t) for c, t in zip(columns, [pa.binary(), *[pa.int64()] * 3], strict=True)]
        return pa.StructArray.from_arrays(arrays, names=["kept", "n_bytes", "n_removed", "n_spans"])

    rows = _keyed(docs)
    joined = rows.join(_ranges(rows.drop("doc"), length, most_slices), ["doc_id", "text_hash"], "left")
    return joined.select("doc", remove("text", "ranges").alias("left")).select("doc", "left.*")
