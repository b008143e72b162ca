"""A corpus without any rows gives empty results, not errors."""

from __future__ import annotations

import pytest

import corpus_pipeline
from loanrisk.llm import queries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-corpus"))
    for table in ("documents", "labels", "pages"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize(
    "query", [queries.token_record_index, queries.document_quality, queries.document_languages, queries.page_texts, corpus_pipeline.run]
)
def test_nothing_comes_of_nothing(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
