from __future__ import annotations

import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, hash string, kept boolean"


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names operators use themselves."""

    def make(rows):
        full = [(i, t, None, None, len(t or ""), "x", None) for i, t in rows]
        return spark.createDataFrame(full, COLUMNS)

    return make


# Made up for the tests: odd texts that every operator must take.
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Ünï çödé 日本語 \U0001f600 ½"),
    (5, "a b c"),
    (5, "a b c"),
    (6, "word " * 30_000),
    (7, "'s <|endoftext|> x  <|endoftext|>"),
    (8, "x\x1cy\x00z"),
]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD)
