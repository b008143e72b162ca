"""Token counts against the library itself, and what a second run still encodes."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from loanrisk.llm import token_counts
from tests.llm.conftest import ODD

# Made up for the tests: spellings of one text, and special tokens written out.
MORE = [*ODD, (9, "two words"), (10, "two▁words"), (11, "<s> x </s><unk>"), (12, "  two  words "), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def model(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def _stored(spark, path):
    return {(bytes(r["tokenizer"]), bytes(r["content"])): r["n_tokens"] for r in spark.read.parquet(path).collect()}


def test_counts_equal_the_library_and_are_stored_once(spark, make_docs, model, tmp_path):
    library, path = SentencePieceProcessor(model_file=model), str(tmp_path / "counts")
    expected = sorted(((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in MORE), key=repr)
    for _ in range(2):
        got = token_counts.token_counts(make_docs(MORE), model, path).collect()
        assert sorted((tuple(r) for r in got), key=repr) == expected
        # Null and empty texts share a count, and so do both spellings of a space and repeated rows.
        assert spark.read.parquet(path).count() == len({(t or "").replace("▁", " ") for _, t in MORE})


def test_stored_counts_are_used_and_other_tokenizers_ignored(spark, make_docs, model, tmp_path):
    path = str(tmp_path / "counts")
    token_counts.token_counts(make_docs([(1, "first")]), model, path)
    (key,) = _stored(spark, path)
    other = spark.createDataFrame([(key[0], key[1], 77), (b"other", key[1], 99)], token_counts.COUNTS_SCHEMA)
    other.write.mode("overwrite").parquet(str(tmp_path / "edited"))
    got = token_counts.token_counts(make_docs([(1, "first"), (2, "second")]), model, str(tmp_path / "edited"))
    assert sorted((r["doc_id"], r["n_tokens"]) for r in got.collect())[0] == (1, 77)
    assert len(_stored(spark, str(tmp_path / "edited"))) == 3


def test_no_documents(make_docs, model, tmp_path):
    assert token_counts.token_counts(make_docs([]), model, str(tmp_path / "counts")).collect() == []
