"""The tree of shared beginnings against one built from every beginning of every conversation."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from loanrisk.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, name string"


def _paths(spark, conversations):
    rows = [(c, i, role, text, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return prefix_trie.conversation_paths(spark.createDataFrame(rows, SCHEMA))


def _expected(conversations):
    plain = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in conversations.items()}
    nodes = {}
    for c, turns in plain.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], set()).add(c)
    rows = []
    for node, members in nodes.items():
        under = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in nodes if n and n[:-1] == node]
        leaves = sum(all(n == m or m[: len(n)] != n for m in under) for n in under)
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(str(c) for c in sorted(members) if plain[c] == node)
        parent = min(nodes[node[:-1]]) if node else None
        rows.append((min(members), len(node), parent, len(members), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


# Made up for the test: a small set of turns, so that beginnings repeat; many copies of one conversation.
def _conversations():
    draw = random.Random(7)
    turns = [("user", "a"), ("user", "é"), ("assistant", "a"), ("user", None), (None, "long " * 50), ("use", "ra")]
    some = {c: [draw.choice(turns) for _ in range(draw.randrange(1, 7))] for c in range(150)}
    return some | {c: turns[:3] for c in range(1000, 1060)} | {-5: turns[:1] * 60}


@pytest.mark.parametrize("turns_per_shard", [200_000, 300, 40])
def test_nodes_equal_all_beginnings(spark, turns_per_shard):
    conversations = _conversations()
    got = prefix_trie.prefix_trie(_paths(spark, conversations), turns_per_shard).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _expected(conversations)


def test_conversations_without_turns_and_none_at_all(spark):
    two = spark.createDataFrame([(3, None), (2, b"")], "conv_id long, path binary")
    ends = hashlib.sha256(b"2,3").hexdigest()
    assert [tuple(r) for r in prefix_trie.prefix_trie(two).collect()] == [(2, 0, None, 2, 0, 1, 0, ends)]
    assert prefix_trie.prefix_trie(two.where("conv_id > 9")).collect() == []


def test_turns_without_number_come_first_and_those_without_conversation_are_left_out(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (None, 0, "user", "c")]
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    first, second = (r["path"] for r in paths.orderBy("conv_id").collect())
    assert first == second and len(first) == 2 * prefix_trie.TURN_BYTES


def test_ids_of_a_common_path_are_joined_over_pieces(monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 7)
    path = b"p" * prefix_trie.TURN_BYTES
    sorted_rows = pa.RecordBatch.from_arrays([pa.array([path] * 100), pa.array(range(100))], names=["path", "conv_id"])
    pieces = list(prefix_trie._pieces(iter([sorted_rows])))
    assert sum(p.num_rows for p in pieces) == 15
    ((_, (end,)),) = prefix_trie._whole_paths(iter(pieces))
    assert (end["convs"], end["smallest"]) == (100, 0)
    assert end["ends"] == hashlib.sha256(",".join(map(str, range(100))).encode()).hexdigest()
