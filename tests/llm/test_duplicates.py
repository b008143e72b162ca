"""Exact copies, near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import exact_dedup, near_dedup, repeats
from tests.conftest import data_dir


def test_exact_copies_equal_the_sql(spark, tmp_path):
    folder = data_dir("sf0.001")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS FROM read_parquet('{folder}/documents.parquet')")
    expected = sorted(db.execute(exact_dedup.DUPLICATE_GROUPS_SQL).fetchall())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # The second hash lets many different texts collide.
    for hash_text in (exact_dedup.content_hash, lambda text: F.length(text) % 7):
        assert sorted(tuple(r) for r in exact_dedup.duplicate_groups(docs, hash_text).collect()) == expected


def test_exact_copies_of_odd_rows(odd_docs):
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_groups(odd_docs).collect()}
    assert rows[1] == (3, 3, False) and rows[3] == (3, 3, True) and rows[5] == (5, 2, True)


def _components(texts: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = [x for x in "".join(c.lower() if c.isascii() else c for c in text or "").split()]
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return root


def test_near_duplicates_equal_all_pairs(make_docs):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one two", 3: "ONE  two", 4: "one two three"}
    for i in range(5, 60):
        # Made up for the test: copies with more and more words replaced.
        copy = [w if rng.random() > 0.001 * i else f"x{rng.randrange(10**6)}" for w in base]
        texts[i] = " ".join(copy)
    got = near_dedup.near_duplicates(make_docs(texts.items()), words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == _components(texts, 4, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_large_groups_of_near_copies_need_few_comparisons(make_docs, monkeypatch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(400):
        # Made up for the test: copies of which about half are similar enough to any one of them.
        copy = list(base)
        for k in rng.sample(range(200), 3 + i % 6):
            copy[k] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    compared = []
    confirmed = near_dedup._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    got = near_dedup.near_duplicates(make_docs(texts.items()), words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == _components(texts, 4, 80)
    assert sum(compared) < 12 * len(texts)


@pytest.mark.parametrize("base", [repeats.BASE, 1])  # with base 1 all strings of the same bytes collide
def test_repeated_ranges_equal_brute_force(base):
    rng = random.Random(5)
    slices = [bytes(rng.choice(b"ab") for _ in range(rng.randint(5, 60))) for _ in range(40)]
    for length in (5, 9, 14):
        counts = Counter(x[k : k + length] for x in slices for k in range(len(x) - length + 1))
        expected = [
            {j for k in range(len(x) - length + 1) if counts[x[k : k + length]] > 1 for j in range(k, k + length)} for x in slices
        ]
        covered = [set() for _ in slices]
        for i, start, end in repeats.repeated_ranges(slices, length, base):
            covered[i] |= set(range(start, end))
        assert covered == expected


@pytest.mark.parametrize("most_slices", [1, 1000])
def test_repeats_are_removed_everywhere(make_docs, most_slices):
    rng = random.Random(9)
    fresh = lambda n: "".join(rng.choice("abcdefghijklmnop é") for _ in range(n))
    passage = fresh(60)
    texts = [None, "", fresh(100) + passage + fresh(50), passage + fresh(80), fresh(90) + passage, "xyz" * 40, fresh(200), passage[:30]]
    got = {r["doc"]["doc_id"]: r for r in repeats.remove_repeats(make_docs(enumerate(texts)), 40, most_slices).collect()}
    counts = Counter()
    data = [(t or "").encode() for t in texts]
    for x in data:
        counts.update(x[k : k + 40] for k in range(len(x) - 39))
    for i, x in enumerate(data):
        gone = {j for k in range(len(x) - 39) if counts[x[k : k + 40]] > 1 for j in range(k, k + 40)}
        assert bytes(got[i]["kept"]) == bytes(b for j, b in enumerate(x) if j not in gone)
        assert got[i]["n_spans"] == sum(j - 1 not in gone for j in gone)


@pytest.mark.parametrize("most_slices", [1, 1000])
def test_repeats_are_removed_from_documents_without_id(make_docs, most_slices):
    rng = random.Random(3)
    a, b, c, passage = ("".join(rng.choice("abcdefghijklmnop") for _ in range(60)) for _ in range(4))
    docs = make_docs([(None, a + passage), (None, passage + b), (4, c + passage)])
    got = repeats.remove_repeats(docs, 40, most_slices).collect()
    assert sorted(bytes(r["kept"]).decode() for r in got) == sorted([a, b, c])


@pytest.mark.parametrize("most_slices", [1, 1000])
def test_repeated_runs_of_short_words_are_removed(make_docs, most_slices):
    rng = random.Random(5)
    fresh = lambda n, letters="abcdefghijklmnopqrstuvwxyz": [rng.choice(letters) for _ in range(n)]
    long, short, signs = fresh(51), fresh(50), "".join(fresh(60, "日本語中文字典書"))
    texts = [["é1", *long, "é2"], ["x3", *long], ["x4", *short, "x5"], ["x6", *short, "x7"], [f"x8{signs}x9"], [signs]]
    docs = make_docs([(None if i == 1 else i, " \n"[i % 2].join(t)) for i, t in enumerate(texts)])
    got = {r["doc"]["text"]: r["kept"] for r in repeats.remove_repeated_runs(docs, 51, most_slices).collect()}
    assert [got[r["text"]] for r in docs.collect()] == ["é1 é2", "x3\n", None, None, "x8x9", ""]


def test_empty_tables(make_docs):
    none = make_docs([])
    assert exact_dedup.duplicate_groups(none).collect() == []
    assert near_dedup.near_duplicates(none).collect() == []
    assert repeats.remove_repeats(none).collect() == []
