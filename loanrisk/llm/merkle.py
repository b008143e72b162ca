"""A manifest that proves which documents a data set held: a Merkle tree over each source, one over all.

Every document is a leaf.  Within a source the leaves ascend by doc_id, and
every three neighbours have one parent, level by level, until one node is
left; the sources' last nodes are joined into one root in the same way.

The tree is stored as rows that each know their parent.  To keep the climb
short, a row links a node not to the next level but to the node five levels
above, together with the siblings met on the way.  Checking documents is a
recursive query: each document's present digest starts at its leaf, and every
step appends the siblings and folds the digest with them, until the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
LEVELS = 5
SPAN = ARITY**LEVELS

_STEPS = "array<struct<before binary, after binary>>"
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# :root names the root node; a document's path ends there.
_CLIMB = """
WITH RECURSIVE climb (row, node, folded, siblings) AS (
  SELECT row, node, folded, siblings FROM {leaves}
  UNION ALL
  SELECT c.row, n.parent,
    aggregate(n.steps, c.folded, (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256))),
    aggregate(n.steps, c.siblings, (p, s) -> concat(p, s.before, s.after))
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT row.*, folded, siblings FROM climb WHERE node = :root
"""


def record_digest(*columns: str) -> Column:
    """SHA-256 (binary) of a row's values, each with its length in bytes, so that no two rows read alike."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _leaves(docs: DataFrame) -> DataFrame:
    """Digest of each document; ``nth`` tells rows apart that share source and doc_id."""
    # A null source comes first, and no named source spells like it.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    number = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
    rows = docs.select(tree.alias("tree"), number.alias("number"), F.col("doc_id").cast("long"), record_digest(*COLUMNS).alias("digest"))
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("tree", "number").orderBy("digest")))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's place in its tree, from 0, and the size of the tree.

    Rows are sorted over all tasks; only one row per task and tree is counted up.
    """
    at = F.monotonically_increasing_id()
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", at)
    rows = stored(rows.withColumn("part", F.shiftright("at", 33)), "ordered-nodes")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def fold(digests: list[bytes], whole_tree: bool) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """The node above neighbouring nodes, and for each of them its siblings before and after, level by level.

    Five levels are climbed, or as many as it takes to leave one node if these are all nodes of a tree.
    """
    steps: list[list[tuple[bytes, bytes]]] = [[] for _ in digests]
    below = [[i] for i in range(len(digests))]
    for _ in range(LEVELS):
        if whole_tree and len(digests) == 1:
            break
        runs = [range(at, min(at + ARITY, len(digests))) for at in range(0, len(digests), ARITY)]
        for run in runs:
            for i in run:
                beside = b"".join(digests[run.start : i]), b"".join(digests[i + 1 : run.stop])
                for member in below[i]:
                    steps[member].append(beside)
        below = [[m for i in run for m in below[i]] for run in runs]
        digests = [hashlib.sha256("".join(digests[i].hex() for i in run).encode()).digest() for run in runs]
    return digests[0], steps


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    beside = pa.list_(pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))
    for whole in batches:
        for at in range(0, whole.num_rows, 100):
            batch = whole.slice(at, 100)
            folded = [fold(d, s <= SPAN) for d, s in zip(batch.column("digests").to_pylist(), batch.column("size").to_pylist(), strict=True)]
            steps = [[[{"before": b, "after": a} for b, a in path] for path in paths] for _, paths in folded]
            columns = [*batch.columns, pa.array([up for up, _ in folded], pa.binary()), pa.array(steps, beside)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "up", "steps"])


def _node(level: int, size: Column, place: Column) -> Column:
    """Name of a node; the last one of a tree has the tree's name."""
    name = F.concat(F.lit(f"{level}."), place.cast("string"), F.col("tree"))
    return F.when(size == 1, F.col("tree")).otherwise(name)


def _linked(rows: DataFrame, level: int) -> DataFrame:
    """Rows of tree, size, place, digest (and others) with their parent's name and digest and the steps to it."""
    others = [c for c in rows.columns if c not in ("tree", "size")]
    page = F.floor(F.col("place") / SPAN).alias("page")
    pages = rows.groupBy("tree", "size", page).agg(F.array_sort(F.collect_list(F.struct("place", *[c for c in others if c != "place"]))).alias("members"))
    pages = pages.withColumn("digests", F.col("members.digest"))
    schema = ", ".join(f"`{n}` {t}" for n, t in pages.dtypes)
    pages = pages.mapInArrow(_fold_batches, f"{schema}, up binary, steps array<{_STEPS}>")
    upper = F.ceil(F.col("size") / SPAN)
    members = pages.select("tree", upper.alias("size"), "page", "up", F.inline(F.arrays_zip("members", "steps")))
    return members.select("tree", "size", "page", "up", "members.*", "steps", _node(level + 1, F.col("size"), F.col("page")).alias("parent"))


def _last_nodes(spark: SparkSession, rows: DataFrame, path: str, level: int) -> DataFrame:
    """Store all levels above linked rows, and return the node that is left of each tree."""
    last = None
    while True:
        above = rows.where(F.col("place") % SPAN == 0).select("tree", "size", F.col("page").alias("place"), F.col("up").alias("digest"))
        done = above.where("size = 1").select("tree", "digest")
        last = done if last is None else last.unionByName(done)
        above = above.where("size > 1")
        if above.isEmpty():
            return last
        level += 1
        linked = _linked(above.withColumn("node", _node(level, F.col("size"), F.col("place"))), level)
        linked.write.parquet(f"{path}/nodes/level={level}")
        rows = spark.read.parquet(f"{path}/nodes/level={level}")


def write_manifest(docs: DataFrame, path: str) -> None:
    """Build the trees over ``docs`` and store them in the new folder ``path``.

    ``docs`` has the columns of a corpus: doc_id, source, lang, n_chars and text;
    others are not covered.  Any of them may be null: a null source is a source
    of its own and comes first, a null doc_id comes first in its source.  Repeated
    rows are leaves of their own.  Without documents there is no root.
    """
    spark = docs.sparkSession
    _linked(_placed(_leaves(docs), "doc_id", "digest"), 0).write.parquet(f"{path}/leaves")
    subroots = _last_nodes(spark, spark.read.parquet(f"{path}/leaves"), path, 0)
    subroots.write.parquet(f"{path}/subroots")
    # The tree over the sources: its lowest nodes are the sources' last ones and keep their names.
    sources = spark.read.parquet(f"{path}/subroots").select(F.lit("root").alias("tree"), F.col("tree").alias("node"), "digest")
    _linked(_placed(sources, "node"), 1000).write.parquet(f"{path}/nodes/level=1000")
    _last_nodes(spark, spark.read.parquet(f"{path}/nodes/level=1000"), path, 1000).write.parquet(f"{path}/root")


def verify(docs: DataFrame, path: str) -> DataFrame:
    """Check documents against a stored manifest.

    Returns for each document of the manifest doc_id, leaf, subroot and root as
    stored, proof (the siblings from leaf to root, 32 bytes each), folded_root
    (the root that follows from the document as it is in ``docs``) and verified.
    A document that ``docs`` lacks has no folded_root and is not verified;
    documents that the manifest lacks are left out.  Rows that share source and
    doc_id are compared in the order of their digests.
    """
    spark = docs.sparkSession
    root = spark.read.schema("tree string, digest binary").parquet(f"{path}/root").first()
    now = _leaves(docs).select("tree", "number", "nth", F.col("digest").alias("folded"))
    leaves = spark.read.parquet(f"{path}/leaves").join(now, ["tree", "number", "nth"], "left")
    subroots = spark.read.parquet(f"{path}/subroots").select("tree", F.col("digest").alias("subroot"))
    start = leaves.join(subroots, "tree").select(
        F.struct("doc_id", F.col("digest").alias("leaf"), "subroot").alias("row"),
        F.col("parent").alias("node"),
        F.expr("aggregate(steps, folded, (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256)))").alias("folded"),
        F.expr("aggregate(steps, CAST('' AS BINARY), (p, s) -> concat(p, s.before, s.after))").alias("siblings"),
    )
    nodes = spark.read.option("basePath", f"{path}/nodes").parquet(f"{path}/nodes").select("node", "parent", "steps")
    limit = spark.conf.get(_ROW_LIMIT)
    # The climb has as many rows as the corpus in every step; it ends by itself at the root.
    spark.conf.set(_ROW_LIMIT, -1)
    try:
        ends = stored(spark.sql(_CLIMB, {"root": root.tree if root else ""}, leaves=start, nodes=nodes), "verified-leaves")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    whole = F.lit(root.digest if root else None).cast("binary")
    return ends.select(
        "doc_id",
        "leaf",
        "subroot",
        whole.alias("root"),
        F.col("siblings").alias("proof"),
        F.col("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == whole, F.lit(False)).alias("verified"),
    )
