"""Quality classifier: logistic regression over hashed word n-grams.

The model is fitted with follow-the-regularised-leader (FTRL-proximal)
updates.  Shards of the labelled rows are fitted in parallel and their weights
averaged, so training is one shuffle of the sampled texts.  A document's score
is a sparse dot product of its n-gram shares and the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows the model is fitted on at most, taken in hash order of their ids.
TRAINING_ROWS = 12_000
SHARDS = 8
BITS = 18

#: Words and runs of punctuation are tokens of their own.
_TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REPEATED, _SHAPES = np.uint64(1), np.uint64(0xC2B2AE3D27D4EB4F)


def ngrams(text: str | None, bits: int = BITS) -> np.ndarray:
    """Hashed n-grams of a whole text, repeats included; empty for null or blank text.

    These are words, word pairs, and triples of word shapes (upper case, lower
    case, other).  A pair of equal words hashes to one shared value, so that
    stuttering text is recognised whatever the word.
    """
    tokens = _TOKENS.findall((text or "").encode("utf-8", "replace"))
    n = len(tokens)
    if not n:
        return np.empty(0, np.int64)
    words = np.fromiter(map(crc32, tokens), np.uint64, n)
    shape = np.fromiter(map(bytes.isupper, tokens), np.uint64, n) * np.uint64(2)
    shape += np.fromiter(map(bytes.islower, tokens), np.uint64, n)
    pairs = np.where(words[1:] == words[:-1], _REPEATED, words[:-1] * np.uint64(31) + words[1:] + np.uint64(7))
    triples = _SHAPES + shape[:-2] * np.uint64(16) + shape[1:-1] * np.uint64(4) + shape[2:]
    return (np.concatenate((words, pairs, triples)) * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def fit_ftrl(texts: list[str | None], labels: list[int], bits: int = BITS, epochs: int = 4, alpha: float = 2.0,
             beta: float = 1.0, l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights of ``2**bits`` n-grams and, last, the intercept, after per-row FTRL-proximal updates."""
    size = 2**bits + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2))

    rows = []
    for text in texts:
        i, count = np.unique(ngrams(text, bits), return_counts=True)
        rows.append((np.append(i, size - 1), np.append(_share(count, count.sum()), 1.0)))
    for _ in range(epochs):
        for (i, x), label in zip(rows, labels, strict=True):
            w = weights(i)
            g = (_sigmoid(w @ x) - label) * x
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - step * w
            n[i] += g * g
    return weights(np.arange(size))


def _share(count: np.ndarray | float, total: float) -> np.ndarray | float:
    """Shares of a text's n-grams, scaled so that one in ten counts 1."""
    return count * 10.0 / max(total, 1)


def _sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -35, 35))))


def score_text(text: str | None, weights: np.ndarray) -> float:
    """Probability that a text has label 1; the intercept alone decides on empty and null texts."""
    i = ngrams(text, (len(weights) - 1).bit_length() - 1)
    return _sigmoid(_share(float(weights[i].sum()), len(i)) + weights[-1])


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  max_rows: int = TRAINING_ROWS, shards: int = SHARDS) -> np.ndarray:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; rows without
    either are left out.  With no labelled document every score is 0.5.
    """
    sample = (
        labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .dropna().orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), F.hash("doc_id").alias("place"), "doc_id", "text", "label"
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "doc_id", "label"], kind="stable")
        weights = fit_ftrl(rows["text"].tolist(), rows["label"].tolist())
        return pd.DataFrame({"rows": [len(rows)], "weights": [weights.astype(np.float32).tobytes()]})

    fitted = rows.groupBy("shard").applyInPandas(fit, "rows long, weights binary").collect()
    if not fitted:
        return np.zeros(2**BITS + 1)
    return np.average([np.frombuffer(r["weights"], np.float32) for r in fitted], axis=0, weights=[r["rows"] for r in fitted])


def score_quality(documents: DataFrame, weights: np.ndarray, score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability of label 1, replacing a column of that name."""
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([score_text(t, shared.value) for t in batch], dtype="float64")

    return documents.withColumn(score_col, score("text"))
