"""Token files, packing and word pieces against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanrisk.llm import packing, token_files, word_pieces
from tests.llm.conftest import ODD


def _ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_files_give_back_what_was_encoded(spark, odd_docs, tokenizers_dir, tmp_path):
    tokenizer = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    path = str(tmp_path / "records")
    token_files.write_token_files(odd_docs, path, tokenizer)
    expected = [(d, ids + [0]) for (d, _), ids in zip(ODD, _ids(tokenizer, [t for _, t in ODD]), strict=True)]
    got = [(r["doc_id"], r["ids"]) for r in token_files.read_token_files(spark, path).collect()]
    assert sorted(got) == expected
    token_files.write_offset_index(spark, path, str(tmp_path / "index"))
    starts = token_files.document_starts(spark.read.parquet(str(tmp_path / "index"))).orderBy("start").collect()
    at = 0
    for row, (doc_id, ids) in zip(starts, expected, strict=True):
        crc = zlib.crc32(np.array(ids, "<u4"))
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"]) == (doc_id, at, len(ids), crc)
        with open(row["file"].removeprefix("file:"), "rb") as f:
            f.seek(row["offset"])
            ((_, payload),) = token_files.frames(f.read(row["length"]))
        assert np.frombuffer(payload, "<u2", offset=8).tolist() == ids
        at += len(ids)


def test_damaged_records_are_noticed():
    record = token_files.frame(b"payload\n")
    assert [p for _, p in token_files.frames(record * 2)] == [b"payload\n"] * 2
    for damaged in (record[:-3], record[:13] + b"X" + record[14:], b"X" + record[1:]):
        with pytest.raises(ValueError, match="damaged"):
            list(token_files.frames(damaged))


def test_packing_places_every_piece_once(odd_docs, tokenizers_dir):
    tokenizer = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, tokenizer, capacity=64).collect()
    lengths = sorted((d, len(i) + 1) for (d, _), i in zip(ODD, _ids(tokenizer, [t for _, t in ODD]), strict=True))
    assert sum(r["length"] for r in rows) == sum(n for _, n in lengths)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(n for _, n in lengths) // 64) + 1


def test_best_two_replace_the_smallest():
    # 6 + 3 leave a gap of 1; 2 and 2 in place of 3 fill it.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]
    assert packing.plan_sequences({}, 10) == []


def test_word_pieces_equal_the_library(odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(
        (d, " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))
        for (d, _), ids in zip(ODD, _ids(path, [t for _, t in ODD]), strict=True)
    )
    assert sorted(tuple(r) for r in word_pieces.encode_and_decode(odd_docs, path).collect()) == expected


def test_empty_tables(make_docs, tokenizers_dir):
    none = make_docs([])
    assert packing.pack_documents(none, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).collect() == []
    assert word_pieces.encoding_digests(none, os.path.join(tokenizers_dir, "word_bpe_49k.json")).collect() == []
