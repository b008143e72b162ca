"""The tree of shared beginnings of conversations, and what sharing them saves.

A conversation becomes one byte string, its path: 20 bytes a turn, made of a
digest of role and text and of the text's length.  Paths sort so that all
conversations with a common beginning are neighbours.  They are dealt out in
ranges; each task numbers the turns it meets, builds a ternary search tree of
its paths, middle path first so that the tree is balanced, and adds up members,
leaves and savings from the deepest nodes to the root.

Only beginnings of a task's first and last path can go on in another range.
These few nodes are left open: with what was added up so far they are dealt out
again, in fewer ranges, until one task closes the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored

TURN_BYTES = 20
TURNS_PER_SHARD = 200_000
IDS_PER_PIECE = 50_000

# What is known of a node from below: conversations, the smallest conv_id, closed children, leaves and
# savings under it, and the digest of the conversations that end there.
_PART = pa.struct(
    [("depth", pa.int64()), ("convs", pa.int64()), ("smallest", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64())]
    + [("saved", pa.int64()), ("ends", pa.string())]
)
_PARTS_SCHEMA = "array<struct<depth long, convs long, smallest long, children long, leaves long, saved long, ends string>>"
_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
_NODES_SCHEMA = f"{_NODES}, ends_sha256 string, name binary, parent_name binary, path binary, parts {_PARTS_SCHEMA}"
_OUT = pa.schema(
    [(c.split()[0], pa.int64()) for c in _NODES.split(", ")]
    + [("ends_sha256", pa.string()), ("name", pa.binary()), ("parent_name", pa.binary()), ("path", pa.binary()), ("parts", pa.list_(_PART))]
)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """The path of every conversation: conv_id and path.

    ``turns`` has conv_id, turn, role and text.  Turns are taken in the order of
    ``turn``, null first; those that share a number follow in the order of their
    digests.  A null role or text counts as empty.  Rows without a conv_id belong
    to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    code = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    coded = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct(F.col("turn").isNotNull(), "turn", code.alias("code")).alias("turn"))
    in_order = F.array_sort(F.collect_list("turn"))["code"]
    return coded.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the sorted conv_ids of each path, so that a path that very many share is a few rows."""

    def pieces() -> Iterator[tuple[bytes, int, int, str]]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for path, same in groupby(rows, key=lambda row: row[0]):
            ids: list[int] = []
            for _, conv_id in same:
                if len(ids) == IDS_PER_PIECE:
                    yield path, ids[0], len(ids), ",".join(map(str, ids))
                    ids = []
                ids.append(conv_id)
            yield path, ids[0], len(ids), ",".join(map(str, ids))

    held: list[tuple[bytes, int, int, str]] = []
    names = ["path", "first", "n", "ids"]
    for piece in pieces():
        held.append(piece)
        if len(held) == 1000 or piece[2] == IDS_PER_PIECE:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held, strict=True)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held, strict=True)], names=names)


def _whole_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[dict]]]:
    """Each path once, with the count and digest of the conversations that have it."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    for path, pieces in groupby(rows, key=lambda row: row[0]):
        digest, convs, smallest = hashlib.sha256(), 0, None
        for _, first, n, ids in pieces:
            digest.update(("," if convs else "").encode() + ids.encode())
            convs, smallest = convs + n, first if smallest is None else smallest
        end = dict(depth=len(path) // TURN_BYTES, convs=convs, smallest=smallest, children=0, leaves=0, saved=0, ends=digest.hexdigest())
        yield path, [end]


def _open_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[dict]]]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)


class SearchTree:
    """A ternary search tree of turn numbers.  Node 0 is the root; a node's number is above its parent's."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [0], [0]
        self.lower, self.equal, self.higher = [0], [0], [0]

    def _new(self, turn: int, parent: int) -> int:
        for values, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            values.append(value)
        for links in (self.lower, self.equal, self.higher):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> list[int]:
        """The nodes of all beginnings of ``turns``, from the root."""
        trail = [0]
        for turn in turns:
            above = trail[-1]
            links, at = self.equal, above
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.lower if turn < self.turn[at] else self.higher
            if not links[at]:
                links[at] = self._new(turn, above)
            trail.append(links[at])
        return trail


def _middle_first(n: int) -> Iterator[int]:
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def _names(path: bytes) -> list[bytes]:
    """A digest for each beginning of a path."""
    running, names = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(path) + 1, TURN_BYTES):
        names.append(running.copy().digest())
        running.update(path[at : at + TURN_BYTES])
    return names


def shard_nodes(rows: list[tuple[bytes, list[dict]]], last: bool, named: bool) -> list[tuple]:
    """Closed nodes and open paths of one range of paths, as rows of the nodes table.

    ``last`` tells that no other range exists, so that all nodes are closed;
    ``named`` that the nodes were open before and closed ones may refer to them.
    """
    rows = sorted(rows, key=lambda row: row[0])
    turns = [[path[at : at + TURN_BYTES] for at in range(0, len(path), TURN_BYTES)] for path, _ in rows]
    dictionary = sorted({turn for path in turns for turn in path})
    number = {turn: i for i, turn in enumerate(dictionary)}
    tree, trails = SearchTree(), [[]] * len(rows)
    for i in _middle_first(len(rows)):
        trails[i] = tree.insert([number[turn] for turn in turns[i]])

    size = len(tree.turn)
    convs, children, leaves, saved = ([0] * size for _ in range(4))
    smallest: list[int | None] = [None] * size
    ends: list[str | None] = [None] * size
    for trail, (_, parts) in zip(trails, rows, strict=True):
        for part in parts:
            node = trail[part["depth"]]
            convs[node] += part["convs"]
            children[node] += part["children"]
            leaves[node] += part["leaves"]
            saved[node] += part["saved"]
            smallest[node] = min((x for x in (smallest[node], part["smallest"]) if x is not None), default=None)
            ends[node] = ends[node] or part["ends"]

    still_open = set() if last else {*trails[0], *trails[-1]}
    for node in range(size - 1, -1, -1):
        if node in still_open:
            continue
        leaves[node] = leaves[node] if children[node] else 1
        if node:
            saved[node] += (convs[node] - 1) * int.from_bytes(dictionary[tree.turn[node]][-4:], "big")
            above = tree.parent[node]
            convs[above] += convs[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            smallest[above] = smallest[node] if smallest[above] is None else min(smallest[above], smallest[node])

    names: dict[int, bytes] = {}
    for i in range(len(rows)) if named else (0, -1):
        names.update(zip(trails[i], _names(rows[i][0]), strict=True))
    out = []
    for node in range(size):
        if node not in still_open:
            above = tree.parent[node]
            waits = node > 0 and above in still_open
            parent = None if waits or not node else smallest[above]
            counts = (convs[node], children[node], leaves[node], saved[node], ends[node])
            out.append((smallest[node], tree.depth[node], parent, *counts, names.get(node) if named else None, names[above] if waits else None, None, None))
    written: set[int] = set()
    for i in {0, len(rows) - 1} if still_open else ():
        mine = [node for node in trails[i] if node not in written and (convs[node] or children[node])]
        written.update(trails[i])
        parts = [(tree.depth[n], convs[n], smallest[n], children[n], leaves[n], saved[n], ends[n]) for n in mine]
        out.append((*[None] * 10, rows[i][0], [dict(zip((f.name for f in _PART), part, strict=True)) for part in parts]))
    return out


def _shards(rows: DataFrame, shards: int, first_round: bool, last: bool) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = list((_whole_paths if first_round else _open_paths)(batches))
        if paths:
            columns = zip(*shard_nodes(paths, last, not first_round), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _OUT, strict=True)], schema=_OUT)

    order = ["path", "first"] if first_round else ["path"]
    return rows.repartitionByRange(shards, "path").sortWithinPartitions(*order).mapInArrow(build, _NODES_SCHEMA)


def prefix_trie(paths: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths`` (conv_id and path).

    Returns conv_id (the smallest that begins so), depth in turns, parent_conv_id
    (of the beginning without its last turn; null for the empty one), n_convs,
    n_children, n_leaves (beginnings under it that nothing continues), saved_bytes
    (text bytes that need not be stored again, over all beginnings under it) and
    ends_sha256 (of the comma-joined conv_ids that end here, ascending).

    A null path is a conversation without turns.  Each row of ``paths`` counts as
    a conversation.  Without rows there are no nodes.  A task holds about
    ``turns_per_shard`` turns, and one conversation at least.
    """
    paths = paths.select(F.coalesce("path", F.lit(b"")).alias("path"), F.col("conv_id").cast("long"))
    sorted_ids = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    rows = stored(sorted_ids.mapInArrow(_pieces, "path binary, first long, n long, ids string"), "conversation-paths")
    nodes, first_round, last = None, True, False
    while not last:
        turns = rows.agg(F.sum(F.octet_length("path") / TURN_BYTES + 1)).first()[0] or 0
        shards = int(turns // turns_per_shard) + 1
        last = shards == 1
        found = stored(_shards(rows, shards, first_round, last), "trie-nodes")
        closed = found.where("path IS NULL").drop("path", "parts")
        nodes = closed if nodes is None else nodes.unionByName(closed)
        rows = found.where("path IS NOT NULL").select("path", "parts")
        # Larger ranges each time, so that the last one comes however long the conversations are.
        first_round, turns_per_shard = False, turns_per_shard * 2
    names = nodes.where("name IS NOT NULL").select(F.col("name").alias("parent_name"), F.col("conv_id").alias("named"))
    return nodes.join(names, "parent_name", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "named").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
