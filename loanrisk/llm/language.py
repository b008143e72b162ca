"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte seen
after a context costs what its count there implies; an unseen one costs an
escape and is looked up after the next shorter context.  Once learned, the
counts are frozen, so the code length of every byte after every context can be
tabled, and the exact code length of a text is a sum of table entries.  The
language that codes a text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.splits import held_out, sample_per_class

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_STEP = 1 << 20


@dataclass
class LanguageModel:
    """symbol: of each byte; node: of each three-symbol context; bits: per language, node and next symbol.

    Every byte of the sample has its own symbol, but for capital letters, which
    have that of the small ones; one more symbol stands for all other bytes.
    """

    languages: list[str]
    symbols: int
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text."""
        data = [b"   " + t.encode("utf-8", "replace") for t in texts]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        flat = self.symbol[np.frombuffer(b"".join(data), np.uint8)].astype(np.int32)
        owner = np.repeat(np.arange(len(texts)), sizes)
        first = np.cumsum(sizes) - sizes
        counts = np.ones(len(flat), bool)
        for i in range(3):
            counts[first + i] = False
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(3, len(flat), _STEP):
            end = min(at + _STEP, len(flat))
            context = (flat[at - 3 : end - 3] * self.symbols + flat[at - 2 : end - 2]) * self.symbols + flat[at - 1 : end - 1]
            rows = (self.node[context] * self.symbols + flat[at:end])[counts[at:end]]
            owners = owner[at:end][counts[at:end]]
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(owners, self.bits[k][rows], len(texts))
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its posterior probability; ``und`` with score 0 for texts without a letter."""
        known = [bool(t and _LETTER.search(t)) for t in texts]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if any(known) and self.languages:
            bits = self.code_lengths([t for t, k in zip(texts, known, strict=True) if k])
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            for i, row in enumerate(np.flatnonzero(known)):
                names[row], scores[row] = self.languages[best[i]], float(share[i])
        return names, scores


def _frozen(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after each context (row) with escapes to those after the shorter context."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    seen = counts / np.maximum(total + kinds, 1)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    return np.where(counts > 0, seen, escape * shorter)


def learn(texts: dict[str, list[str]], least: int = 10) -> LanguageModel:
    """Build the trees from texts per language; contexts of three bytes need ``least`` occurrences in a language."""
    languages = sorted(texts)
    data = [np.frombuffer(b"   ".join([b"", *(t.encode("utf-8", "replace") for t in texts[k])]), np.uint8) for k in languages]
    lower = np.arange(256)
    lower[65:91] += 32
    occurs = np.unique(lower[np.concatenate([*data, np.zeros(0, np.uint8)])])
    size = len(occurs) + 1
    symbol = np.full(256, size - 1, np.uint8)
    symbol[occurs] = np.arange(size - 1)
    symbol = symbol[lower]

    counted = []
    for flat in data:
        s = symbol[flat].astype(np.int64)
        grams = ((s[:-3] * size + s[1:-2]) * size + s[2:-1]) * size + s[3:]
        counted.append(np.unique(grams, return_counts=True))

    def contexts(order: int, at_least: int) -> np.ndarray:
        """Contexts of so many bytes that occur often enough in some language."""
        often = np.zeros(size**order, bool)
        for g, n in counted:
            often |= np.bincount(g // size % size**order, n, size**order) >= at_least
        return np.flatnonzero(often)

    # Nodes: all contexts of one byte, those of two that occur, those of three that are common enough.
    pairs, triples = contexts(2, 1), contexts(3, least)
    node = np.arange(size**3, dtype=np.int32) % size
    node.reshape(size, size**2)[:, pairs] = size + np.arange(len(pairs))
    pair_rows = node[triples]
    node[triples] = size + len(pairs) + np.arange(len(triples))
    tables = []
    for g, n in counted:

        def after(chosen: np.ndarray, order: int, g: np.ndarray = g, n: np.ndarray = n) -> np.ndarray:
            """How often each symbol follows each of the chosen contexts."""
            context = g // size % size**order
            row = np.searchsorted(chosen, context)
            known = (row < len(chosen)) & (chosen[np.minimum(row, len(chosen) - 1)] == context) if len(chosen) else np.zeros(len(g), bool)
            return np.bincount(row[known] * size + g[known] % size, n[known], len(chosen) * size).reshape(-1, size)

        none = _frozen(np.bincount(g % size, n, size).reshape(1, size), np.full((1, size), 1 / size))
        one = _frozen(after(np.arange(size), 1), np.repeat(none, size, axis=0))
        both = np.concatenate([one, _frozen(after(pairs, 2), one[pairs % size])])
        both = np.concatenate([both, _frozen(after(triples, 3), both[pair_rows])])
        tables.append(-np.log2(both).astype(np.float32).ravel())
    return LanguageModel(languages, size, symbol, node, np.array(tables))


def fit_languages(docs: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Learn from at most ``rows_per_language`` documents of each language that are not held out."""
    usable = docs.where(~held_out() & F.col("lang").isNotNull() & (F.length("text") > 0))
    texts: dict[str, list[str]] = {}
    for row in sample_per_class(usable.select("doc_id", "text", "lang"), "lang", rows_per_language).collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return learn(texts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, held_out, lang_pred and score.

    Null and empty texts and texts without a letter give ``und``, as does every
    text if no language was learned.  Repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                names, scores = shared.value.predict(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(names), pa.array(scores)],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
