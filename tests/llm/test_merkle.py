"""Merkle manifests against trees built by hand, one level at a time."""

from __future__ import annotations

import hashlib

import pytest

from loanrisk.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, node string, digest string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """Root of a list of hashes, and each one's siblings on the way up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(len(nodes)))[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [_h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], _leaf(r))) for s in sources]
    trees = [_tree([_leaf(r) for r in m]) for m in members]
    root, upper = _tree([t[0] for t in trees])
    return sorted(
        (repr(r[0]), _leaf(r), trees[s][0], root, "".join(trees[s][1][i] + upper[s]))
        for s, m in enumerate(members)
        for i, r in enumerate(m)
    )


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


# Made up for the test: sources of many sizes, odd names, nulls, a repeated row and a repeated doc_id.
ROWS = [(i, "big", "en", i, f"text {i}\n") for i in range(800)]
ROWS += [(i, f"s{i % 9}", None, None, None) for i in range(1000, 1040)]
ROWS += [(1, None, "en", 1, "a"), (None, None, None, None, None), (7, "", "de", 0, ""), (8, "é", "fr", 1, "ü"), (8, "é", "fr", 1, "ü"), (8, "é", "fr", 1, "v")]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:243], ROWS[:244], ROWS[840:842]], ids=["all", "one", "span", "span and one", "null source"])
def test_manifest_equals_a_tree_built_by_hand(spark, tmp_path, rows):
    path = str(tmp_path / "manifest")
    merkle.write_manifest(_docs(spark, rows), path)
    got = merkle.verify(_docs(spark, rows), path).collect()
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    assert sorted((repr(r["doc_id"]), r["leaf"].hex(), r["subroot"].hex(), r["root"].hex(), r["proof"].hex()) for r in got) == _expected(rows)


def test_changed_and_missing_documents_are_found(spark, tmp_path):
    path = str(tmp_path / "manifest")
    merkle.write_manifest(_docs(spark, ROWS), path)
    changed = [(*r[:4], r[4].replace("\n", "")) if r[0] in (3, 700) else r for r in ROWS if r[0] != 5]
    got = merkle.verify(_docs(spark, changed), path).collect()
    assert {r["doc_id"]: r["folded_root"] is None for r in got if not r["verified"]} == {3: False, 700: False, 5: True}
    # The root folded from a changed document is the one that the changed corpus has.
    merkle.write_manifest(_docs(spark, [(*r[:4], "text 3") if r[0] == 3 else r for r in ROWS]), f"{path}-changed")
    assert {r["folded_root"] for r in got if r["doc_id"] == 3} == {spark.read.parquet(f"{path}-changed/root").first()["digest"]}


def test_no_documents(spark, tmp_path):
    merkle.write_manifest(_docs(spark, []), str(tmp_path / "none"))
    assert merkle.verify(_docs(spark, []), str(tmp_path / "none")).collect() == []
