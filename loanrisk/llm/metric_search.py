"""Exact top-k search by inner product in a paged M-tree.

The largest inner products are the smallest distances once every vector gets
one more component that brings it to the length of the longest one, while
queries get a zero.  Under that metric the vectors form a tree of three levels:
regions around routing vectors, pages of bounded size within a region, and
leaves within a page.  Every node keeps its covering radius, and everything
below a node its distance to it.  By the triangle inequality these stored
distances rule out most of a node before any distance to a query is computed.

Each query first searches the page that it lies in itself.  The k-th score found
there is the bound with which it searches the regions that may hold better ones,
nearest leaves first.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored

PAGE_SCHEMA = "region int, page int, node binary"
HIT_SCHEMA = "query_id long, vec_id long, score long"
# Rounding errors of distances stay far below this share of the longest vector.
_SLACK = 1e-7


@dataclass
class Page:
    """Vectors in leaf order with the nodes above them."""

    ids: np.ndarray
    vectors: np.ndarray
    leaf_of: np.ndarray
    to_leaf: np.ndarray
    leaves: np.ndarray  # routing vectors with their extra component
    leaf_radius: np.ndarray
    leaf_to_region: np.ndarray


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings each to the squared length ``longest``."""
    extra = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
    return np.c_[vectors, extra]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def build_page(ids: np.ndarray, vectors: np.ndarray, region: np.ndarray, longest: float, leaf_size: int) -> Page:
    """Deal the vectors to leaves around routing vectors spread evenly over the ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    full = lengthened(vectors, longest)
    leaves = np.unique(full[:: max(1, leaf_size)], axis=0)
    away = distances(full, leaves)
    leaf_of = away.argmin(1)
    order = np.argsort(leaf_of, kind="stable")
    to_leaf = away[np.arange(len(ids)), leaf_of]
    radius = np.zeros(len(leaves))
    np.maximum.at(radius, leaf_of, to_leaf)
    return Page(
        ids[order], vectors[order], leaf_of[order], to_leaf[order], leaves, radius, distances(leaves, region[None])[:, 0]
    )


def search_page(page: Page, query: np.ndarray, query_id: int, to_region: float, k: int, bound: float, longest: float):
    """The best k scores of at least ``bound`` in a page, ties to smaller ids: (score, id) pairs."""
    full = np.append(query, 0.0)
    reach = float(query @ query) + longest
    slack = _SLACK * np.sqrt(reach + 1)

    def farthest(score: float) -> float:
        return np.inf if score == -np.inf else np.sqrt(max(reach - 2 * score, 0)) + slack

    best: list[tuple[float, int]] = []
    limit = farthest(bound)
    near = np.flatnonzero(np.abs(to_region - page.leaf_to_region) - page.leaf_radius <= limit)
    to_leaves = distances(full[None], page.leaves[near])[0]
    least = to_leaves - page.leaf_radius[near]
    starts = np.searchsorted(page.leaf_of, near)
    ends = np.searchsorted(page.leaf_of, near, side="right")
    for i in np.argsort(least, kind="stable"):
        if least[i] > limit:
            break
        rows = slice(starts[i], ends[i])
        possible = np.flatnonzero(np.abs(to_leaves[i] - page.to_leaf[rows]) <= limit)
        scores = page.vectors[rows][possible] @ query
        good = np.flatnonzero(scores >= bound)
        if not len(good):
            continue
        ids = page.ids[rows][possible[good]]
        if len(good) > 4 * k:
            top = np.lexsort((ids, -scores[good]))[: k + 1]
            good, ids = good[top], ids[top]
        found = [(s, -v) for s, v in zip(scores[good].tolist(), ids.tolist(), strict=True) if v != query_id]
        best = sorted(best + found, reverse=True)[:k]
        if len(best) == k and best[-1][0] > bound:
            bound = best[-1][0]
            limit = farthest(bound)
    return [(s, -v) for s, v in best]




def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of doubles, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, values in zip(out, column.to_pylist(), strict=True):
        row[: len(values)] = values
    return out


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, page_size: int = 512, leaf_size: int = 128, most_regions: int = 256
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both tables have vec_id and vector (array of long).  Returns query_id, rank,
    vec_id and score; a query never finds its own id, ties go to smaller ids, and
    a query has fewer rows if there are fewer vectors.  Shorter vectors count as
    ending in zeros.  Squared lengths must stay below 2**53.
    """
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    known = vectors.agg(F.max(square).alias("longest"), F.max(F.size("vector")).alias("width"), F.count("*").alias("n")).first()
    longest, width = known["longest"] or 0.0, max(known["width"] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    n_regions = min(most_regions, known["n"] // (4 * page_size) + 1)
    # Equal vectors make equal routing vectors; one of them is enough.
    routing = vectors.orderBy(F.xxhash64("vec_id")).limit(n_regions).select("vector").toArrow().column(0)
    routing = np.unique(lengthened(_matrix(routing, width), longest), axis=0)

    def assign(queries_too: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = _matrix(batch.column(1), width)
                full = np.c_[own, np.zeros(len(own))] if queries_too else lengthened(own, longest)
                away = distances(full, routing)
                region = away.argmin(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(region), pa.array(away[np.arange(len(own)), region])],
                    names=["vec_id", "vector", "region", "to_region"],
                )

        return run

    schema = "vec_id long, vector array<long>, region int, to_region double"
    narrow = [F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")]
    placed = stored(vectors.select(*narrow).mapInArrow(assign(False), schema), "vectors")
    regions = placed.groupBy("region").agg(F.max("to_region").alias("radius"), F.count("*").alias("n")).collect()
    radius, n_pages = np.full(len(routing), -np.inf), [1] * len(routing)
    for r in regions:
        radius[r["region"]], n_pages[r["region"]] = r["radius"], -(-r["n"] // page_size)

    def home_page(vec_id: str):
        pages = F.element_at(F.lit(n_pages or [1]), F.col("region") + 1)
        return F.pmod(F.xxhash64(vec_id), pages).cast("int").alias("page")

    def build(key: tuple, table: pa.Table) -> pa.Table:
        region, page = (x.as_py() for x in key)
        ids = table.column("vec_id").to_numpy()
        node = build_page(ids, _matrix(table.column("vector"), width), routing[region], longest, leaf_size)
        node.vectors = node.vectors.astype(np.int64 if np.abs(node.vectors).max() >= 1 << 31 else np.int32)
        return pa.table({"region": pa.array([region], pa.int32()), "page": pa.array([page], pa.int32()), "node": [pickle.dumps(node)]})

    paged = placed.select("vec_id", "vector", "region", home_page("vec_id"))
    pages = stored(paged.groupBy("region", "page").applyInArrow(build, PAGE_SCHEMA), "pages")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region, node, asked in zip(*(batch.column(c) for c in ("region", "node", "asked")), strict=True):
                page, asked = pickle.loads(node.as_py()), asked.values
                page.vectors = page.vectors.astype(float)
                own = _matrix(asked.field("vector"), width)
                to_region = distances(np.c_[own, np.zeros(len(own))], routing[region.as_py()][None])[:, 0]
                bounds = asked.field("bound").to_numpy(zero_copy_only=False)
                found = [
                    (query_id, vec_id, int(score))
                    for query, query_id, away, bound in zip(own, asked.field("vec_id").to_pylist(), to_region, bounds, strict=True)
                    for score, vec_id in search_page(page, query, query_id, away, k, bound, longest)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"]
                    )

    def answers(requests: DataFrame) -> DataFrame:
        # Requests hold each query once per page, far more than their tables' sizes suggest: never broadcast them.
        return requests.hint("merge").join(pages, ["region", "page"]).select("region", "node", "asked").mapInArrow(search, HIT_SCHEMA)

    n_blocks = queries.count() // 256 + 1
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)).alias("block")
    asking = stored(
        queries.select(*narrow).mapInArrow(assign(True), schema).select("vec_id", "vector", "region", home_page("vec_id"), block), "queries"
    )
    asked = lambda bound: F.collect_list(F.struct("vec_id", "vector", bound.alias("bound"))).alias("asked")
    first = stored(answers(asking.groupBy("region", "page", "block").agg(asked(F.lit(float("-inf"))))), "first-hits")
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("bound"))
    bounded = asking.hint("merge").join(bounds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").fillna(float("-inf"), ["bound"])

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the regions that may hold a vector as good as its bound."""
        for batch in batches:
            own, bound = _matrix(batch.column("vector"), width), batch.column("bound").to_numpy(zero_copy_only=False)
            reach = (own**2).sum(1) + longest
            limit = np.sqrt(np.maximum(reach - 2 * np.where(np.isinf(bound), -np.inf, bound), 0)) + _SLACK * np.sqrt(reach + 1)
            query, region = np.nonzero(distances(np.c_[own, np.zeros(len(own))], routing) - radius <= limit[:, None])
            columns = [c.take(pa.array(query)) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(region.astype(np.int32))], names=[*batch.schema.names, "region"])

    wanted = bounded.select("vec_id", "vector", "bound", "block", F.col("region").alias("home"), F.col("page").alias("home_page"))
    schema = "vec_id long, vector array<long>, bound double, block long, home int, home_page int, region int"
    wanted = wanted.mapInArrow(promising, schema)
    wanted = wanted.withColumn("page", F.explode(F.sequence(F.lit(0), F.element_at(F.lit(n_pages or [1]), F.col("region") + 1) - 1)))
    wanted = wanted.where("NOT (region = home AND page = home_page)")
    later = answers(wanted.groupBy("region", "page", "block").agg(asked(F.col("bound"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(later).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
