"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  Documents with equal sets are one
node.  Nodes that share all minima of a band are candidates; of the minima
themselves only the low bits are kept, packed into a few integers.  The share of
equal groups of bits, corrected for chance collisions, estimates the similarity
and drops most false candidates before any full set is compared.

Within a band bucket every node is compared with one leader first, then with 8,
with 64 and so on, drawn at random.  One link is enough to join a component, and a
node that found none among the leaders so far has few in the whole bucket, so each
turn finds a few links a node, however large the bucket is.  Only nodes that are
still in different components afterwards are compared with each other.  Parity
bitmaps of the full sets rule out most pairs before the sets are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.components import components
from loanrisk.llm.storage import stored
from loanrisk.llm.worker_memory import keep_only, releasing

BANDS, ROWS, LOW_BITS = 24, 4, 2
MINIMA = BANDS * ROWS
WORDS_OF_BITS = MINIMA * LOW_BITS // 64
# So many times more leaders lead a bucket in each turn.
MORE_LEADERS = 8
# Five standard deviations of the estimate at a similarity of 0.8.
MARGIN = 0.25
# Bits of the parity bitmap of a full set, as a power of two.
PARITY_POWER = 11

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_MAX_CACHED = 500_000

SHINGLES_SCHEMA = "doc_id long, n_shingles long, set_id binary, bits array<long>, bands array<long>"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    split = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    keep_only(_hashes, _MAX_CACHED)
    hashes = np.fromiter(map(_hashes.__getitem__, split), np.uint64, len(split))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : len(hashes) - size + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed low bits of the minima, and one key per band."""
    minima = np.full(MINIMA, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        minima = np.minimum(minima, (shingles[at : at + 2048, None] * _FACTORS).min(0))
    # The low bits of a product are those of its factors alone; the mixed ones depend on all bits.
    minima = (minima ^ (minima >> np.uint64(32))) * _MIX
    low = (minima >> np.uint64(40)) & np.uint64((1 << LOW_BITS) - 1)
    places = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    bits = np.bitwise_or.reduce(low.reshape(WORDS_OF_BITS, -1) << places, axis=1)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * _MIX
        keys ^= keys >> np.uint64(31)
    return bits.view(np.int64), keys.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each of 2048 classes of shingles one bit: whether the set has an odd number of them."""
    odd = np.bincount((shingles >> np.uint64(64 - PARITY_POWER)).astype(np.int64), minlength=1 << PARITY_POWER) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingled(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                part = whole.slice(at, 1000)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    found = shingle_hashes(text, words)
                    bits, keys = signature(found) if len(found) else (None, None)
                    rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), bits, keys))
                longs = pa.list_(pa.int64())
                types = [pa.int64(), pa.int64(), pa.binary(), longs, longs]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "bits", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(run), SHINGLES_SCHEMA)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from packed low bits: equal groups of bits, less those that are equal by chance."""
    lowest = sum(1 << i for i in range(0, 64, LOW_BITS)) - (1 << 64 if LOW_BITS == 1 else 0)
    different = F.lit(0)
    for i in range(WORDS_OF_BITS):
        x = a[i].bitwiseXOR(b[i])
        folded = x
        for k in range(1, LOW_BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(x, k))
        different = different + F.bit_count(folded.bitwiseAND(F.lit(lowest)))
    chance = 1 / (1 << LOW_BITS)
    return (1 - different / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _full_sets(nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes of each node and their parity bitmap, from the text of its first document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                node, set_id, text = (c.to_pylist() for c in whole.slice(at, 1000).columns)
                found = [shingle_hashes(t, words) for t in text]
                # Where a doc_id is repeated, only the row with this very set counts.
                own = [hashlib.blake2b(f.tobytes(), digest_size=16).digest() == s for f, s in zip(found, set_id, strict=True)]
                longs = pa.list_(pa.int64())
                sets, parity = pa.array([f.view(np.int64) for f in found], longs), pa.array(map(parity_bitmap, found), longs)
                columns = [pa.array(node, pa.int64()), sets, parity]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles", "parity"]).filter(pa.array(own))

    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(nodes, "first_id")
    found = texts.select("node", "set_id", "text").mapInArrow(releasing(read), "node long, shingles array<long>, parity array<long>")
    return stored(found.dropDuplicates(["node"]), "shingle-sets")


def _similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two nodes may be similar enough, from the sizes of their sets, their packed bits and their parity bitmaps."""
    fewer, more = (f(a["n_shingles"], b["n_shingles"]) for f in (F.least, F.greatest))
    close = estimated_similarity(a["bits"], b["bits"]) >= percent / 100 - MARGIN
    return (fewer * 100 >= more * percent) & close & _may_link(a["parity"], b["parity"], fewer + more, percent)


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b) of nodes those whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.concatenate([v.values.to_numpy() for v in (x, y)])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    compared = stored(pairs, "candidates").join(full.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    compared = compared.join(full.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    return stored(compared.select("a", "b", "x", "y").mapInArrow(releasing(compare), "a long, b long"), "links")


def _may_link(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """Whether parity bitmaps allow a similarity of ``percent``, for sets of ``sizes`` shingles together.

    Shingles in both sets cancel out, so each bit that differs stands for at least
    one shingle that only one set has: no pair that is similar enough is lost.
    """
    different = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range((1 << PARITY_POWER) // 64)), F.lit(0))
    return different * (100 + percent) <= sizes * (100 - percent)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a shingle similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable) and
    kept (whether it is the document's own).  Documents without words, null texts
    included, are linked with nothing.  Rows that repeat a doc_id each come back,
    judged by their own text.
    """
    rows = stored(_shingled(docs, words), "shingled")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), *(F.any_value(c).alias(c) for c in ("n_shingles", "bits", "bands"))
    )
    nodes = stored(sets.withColumn("node", F.monotonically_increasing_id()), "nodes")
    banded = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    inside = stored(banded.join(stored(shared.drop("n"), "buckets"), "bucket"), "in-buckets")
    met = nodes.join(inside.select("node").distinct(), "node")
    full = _full_sets(met.select("node", "set_id", "first_id"), docs, words)
    traits = met.join(full.select("node", "parity"), "node").select("node", F.struct("n_shingles", "bits", "parity").alias("traits"))
    inside = stored(inside.join(traits, "node"), "members")

    x, y = F.col("x.traits"), F.col("y.traits")
    links, rooted = None, inside.withColumn("root", F.col("node"))
    n_leaders, largest = 1, None
    while links is None or n_leaders < largest:
        # Any node can lead; buckets with one component need no leader any more.
        draw = Window.partitionBy("bucket").orderBy(F.xxhash64("node", F.lit(n_leaders)), "node")
        leaders = rooted.withColumn("place", F.row_number().over(draw)).where(F.col("place") <= n_leaders)
        leaders = stored(leaders.select("bucket", "node", "root", "traits"), "leaders")
        led = leaders.alias("x").join(
            rooted.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root")) & _similar(x, y, percent)
        )
        found = _confirmed(led.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), full, percent)
        links = found if links is None else links.union(found)
        rooted = rooted.drop("root").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"))
        apart = stored(apart.where("least < most").select("bucket", "n"), "apart-buckets")
        rooted = stored(rooted.join(apart.select("bucket"), "bucket"), "apart")
        largest = apart.agg(F.max("n")).first()[0] or 0
        n_leaders *= MORE_LEADERS

    # What the leaders left apart: pairs from different components of one bucket.
    rooted = stored(rooted.join(nodes.select("node", "bands"), "node"), "apart-bands")
    # Two nodes can share many buckets; they are compared in the first of them.
    met_before = F.arrays_overlap(*(F.slice(f"{side}.bands", 1, F.col("x.band")) for side in "xy"))
    across = rooted.alias("x").join(
        rooted.alias("y"),
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") < F.col("y.root")) & ~met_before & _similar(x, y, percent),
    )
    more = _confirmed(across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), full, percent)
    roots = components(links.union(more))

    rooted = nodes.select("node", "set_id", "first_id").join(roots, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(rooted.join(stored(smallest, "components"), "root").select("set_id", "component_id"), "classes")
    found = rows.join(classes, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
