"""BPE encoding and decoding of words in batched numpy merge rounds.

The symbols of many words lie in one flat array.  Each round looks up the rank
of every neighbouring pair by binary search over the sorted pair keys, takes
the lowest rank of each word and merges that pair wherever it occurs in the
word.  Words without a known pair are finished and leave the array.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loanrisk.llm.worker_memory import keep_only

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# str.split also splits at these four control characters, which are not white space here.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_CHUNKS = regex.compile(r"[^\t-\r \x85\xa0  -     　]+")
_MAX_CACHED = 1_000_000
_NO_RANK = np.int64(1 << 40)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    moved = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(moved)) for b in range(256)]


class WordPieces:
    """A lower-casing BPE with word ends, read from a ``tokenizers`` JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.numbers = [str(i) for i in range(size)]
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.final = np.array([vocab[s + suffix] for s in symbols])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.size, self.keys, self.ranks = size, keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, tuple[str, str]] = {}

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; the last symbol of a word starts none."""
        ranks = np.full(len(symbols), _NO_RANK)
        if len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (word[:-1] == word[1:])
            ranks[:-1][known] = self.ranks[at[known]]
        return ranks

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each non-empty word."""
        data = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[raw[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        while len(symbols):
            ranks = self._pair_ranks(symbols, word)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, len(word)]))
            finished = lowest == _NO_RANK
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            symbols, word, ranks, lowest = (x[~finished] for x in (symbols, word, ranks, lowest))
            hits = np.flatnonzero(ranks == lowest)
            if not len(hits):
                break
            # Of overlapping hits, as in "aaa", every second one counts, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(hits) > 1])
            place = np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))
            hits = hits[place % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return np.split(symbols[order], np.cumsum(np.bincount(word, minlength=len(words)))[:-1]) if words else []

    def _words(self, chunk: str) -> list[str]:
        """Normalised words of a chunk without white space; special tokens stay as they are."""
        out = []
        for part in self.split_special.split(chunk) if self.split_special else [chunk]:
            if part in self.special:
                out.append(part)
            elif part:
                part = unicodedata.normalize("NFC", part)
                # One character at a time, so that a final sigma gets no form of its own.
                part = part.lower() if part.isascii() else "".join([c.lower() for c in part])
                out += _WORDS.findall(part)
        return out

    def _learn(self, chunks: list[str]) -> None:
        words = [self._words(c) for c in chunks]
        plain = list({w for ws in words for w in ws if w not in self.special})
        ids = {w: x.tolist() for w, x in zip(plain, self.encode_words(plain), strict=True)}
        ids |= {s: [i] for s, i in self.special.items()}
        for chunk, ws in zip(chunks, words, strict=True):
            own = [i for w in ws for i in ids[w]]
            self.cache[chunk] = " ".join([self.numbers[i] for i in own]), " ".join([self.tokens[i] for i in own])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[str, str]]:
        """Per text its decimal ids and its tokens, each joined by one space.

        The second text is what decoding gives, as the tokenizer has no decoder
        that would join the tokens otherwise.
        """
        split = [
            _CHUNKS.findall(t) if _SEPARATORS.search(t) else t.split() for t in (text or "" for text in texts)
        ]
        keep_only(self.cache, _MAX_CACHED)
        unknown = {c for chunks in split for c in chunks}.difference(self.cache)
        if unknown:
            self._learn(list(unknown))
        for chunks in split:
            both = [x for c in chunks if (x := self.cache[c])[0]]
            yield " ".join([x[0] for x in both]), " ".join([x[1] for x in both])


@functools.lru_cache(maxsize=2)
def word_pieces(tokenizer_json: str) -> WordPieces:
    return WordPieces(tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, batch: int = 500) -> DataFrame:
    """Token ids and decoded text of every document.

    Returns doc_id, ids (decimal, joined by one space) and decoded.  A null or
    empty text, and one of white space only, has no ids and decodes to an empty
    text.  Repeated rows each give a row; a null doc_id stays null.
    """
    return docs.select("doc_id", "text").mapInArrow(_texts(docs, tokenizer_path, batch, digests=False), "doc_id long, ids string, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_path: str, batch: int = 500) -> DataFrame:
    """Like :func:`encode_and_decode`, with token counts and SHA-256 digests in place of the long texts."""
    return docs.select("doc_id", "text").mapInArrow(
        _texts(docs, tokenizer_path, batch, digests=True), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _texts(docs: DataFrame, tokenizer_path: str, batch: int, digests: bool):
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_pieces(spec.value)
        for whole in batches:
            for at in range(0, whole.num_rows, batch):
                part = whole.slice(at, batch)
                ids, decoded = zip(*model.encode(part.column(1).to_pylist()), strict=True)
                if digests:
                    counts = pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64())
                    sha = [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in c]) for c in (ids, decoded)]
                    columns, names = [counts, *sha], ["n_tokens", "ids_sha256", "decoded_sha256"]
                else:
                    columns, names = [pa.array(ids), pa.array(decoded)], ["ids", "decoded"]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), *columns], names=["doc_id", *names])

    return run
