"""Text quality by compression.

Two zstandard dictionaries are built from labelled good and bad texts.  A text
that compresses better with the good one resembles good text.  The difference
of the two sizes, divided by the size of the text, is turned into a probability
by a logistic curve fitted on labelled texts that neither dictionary has seen.
Mere repetition compresses well with either one and so earns no difference.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.splits import held_out, sample_per_class

BLOCK = 512
DICTIONARY_BYTES = 16_000
ACCEPTED = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the slope and intercept of the logistic curve."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality; a null or empty text gets 0."""
        ratios = np.array([_ratio(t, self.good, self.bad) for t in texts])
        curve = 1 / (1 + np.exp(-np.clip(self.slope * ratios + self.intercept, -500, 500)))
        return np.where([bool(t) for t in texts], curve, 0.0)


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    data.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def _ratio(text: str | None, good: bytes, bad: bytes) -> float:
    """How much smaller the text gets with the good dictionary than with the bad one, per byte of text.

    Blocks are compressed each for itself, so that a long text has the same need
    of the dictionary at its end as at its start.
    """
    data = (text or "").encode("utf-8", "replace")
    sizes = [0, 0]
    for at in range(0, len(data), BLOCK):
        for i, dictionary in enumerate((good, bad)):
            sizes[i] += len(_compressor(dictionary).compress(data[at : at + BLOCK]))
    return (sizes[1] - sizes[0]) / max(1, len(data))


def _dictionary(texts: list[str]) -> bytes:
    """Train on blocks; too few texts to train on become the dictionary themselves."""
    data = [t.encode("utf-8", "replace") for t in texts]
    blocks = [d[at : at + BLOCK] for d in data for at in range(0, len(d), BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b" " * 8


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of most likelihood by Newton steps, with a weak pull to 0 against separable data."""
    if not len(x):
        return 0.0, 0.0
    scale = float(x.std()) or 1.0
    inputs, w = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        hessian = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2)
        w = w + np.linalg.solve(hessian, inputs.T @ (weight * (y - p)) - 0.01 * w)
    return float(w[0] / scale), float(w[1])


def learn(labelled: list[tuple[str, int]], odds: float = 1.0) -> QualityModel:
    """Two thirds of the texts make the dictionaries, the others fit the curve.

    ``odds`` is how many good texts there are to each bad one where scores will
    be used; the good ones among ``labelled`` are weighted to match.
    """
    shown = [x for i, x in enumerate(labelled) if i % 3]
    kept = labelled[::3]
    good, bad = (_dictionary([t for t, q in shown if q == label]) for label in (1, 0))
    ratios = np.array([_ratio(t, good, bad) for t, _ in kept])
    quality = np.array([q for _, q in kept], float)
    seen = (quality.sum() + 1) / (len(quality) - quality.sum() + 1)
    return QualityModel(good, bad, *_logistic(ratios, quality, np.where(quality == 1, odds / seen, 1.0)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1000) -> QualityModel:
    """Learn from at most ``rows_per_class`` good and as many bad documents that are not held out.

    Labels that are null or neither 0 nor 1 are passed over.  Scores are calibrated
    to the share of good documents among all usable labels.
    """
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    chosen = sample_per_class(usable, "quality", rows_per_class)
    rows = docs.where(F.length("text") > 0).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    # In hash order, which is unrelated to where and how the documents were collected.
    rows.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["text"]))
    odds = (share.get(1, 0) + 1) / (share.get(0, 0) + 1)
    return learn([(r["text"], r["quality"]) for r in rows], odds)


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[..., Column]:
    """A function of a text column that gives the score of each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts.to_pylist()), pa.float64())

    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id, held_out, score and predicted (1 if accepted).

    Null and empty texts get 0.  Repeated rows each give a row.
    """
    score = quality_score(docs.sparkSession, model)
    scored = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The accepted documents with all their columns; null and empty texts are never accepted, repeated rows all or none."""
    return docs.where(quality_score(docs.sparkSession, model)("text") >= ACCEPTED)
