"""Linear scorers over hashed character trigrams: features, fitting, and a bounded sample to fit on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import texts

#: Number of buckets that trigrams are hashed to.
BUCKETS = 1 << 12
#: Bytes hashed at once, which bounds the memory for a very long text.
CHUNK = 1 << 20


def trigrams(text: bytes) -> np.ndarray:
    """Share of each hashed byte trigram in the whole text, as square roots: a vector of length 1.

    A text of fewer than three bytes gives zeros.
    """
    counts = np.zeros(BUCKETS)
    data = np.frombuffer(text, np.uint8)
    for i in range(0, max(len(data) - 2, 0), CHUNK):
        part = data[i : i + CHUNK + 2].astype(np.uint32)
        codes = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        counts += np.bincount((codes * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def features(text: Column, prepare: Callable[[bytes], bytes] = bytes) -> Column:
    """The texts' trigram vectors in half precision, packed for :func:`matrix`."""

    @F.arrow_udf("binary")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([trigrams(prepare(t)).astype("<f2").tobytes() for t in texts(column)], pa.binary())

    return of(text)


def matrix(packed: pa.ChunkedArray) -> np.ndarray:
    """The vectors that :func:`features` has packed, one in each row, with a last column of ones for the bias."""
    x = np.ones((len(packed), BUCKETS + 1), np.float32)
    for i, row in enumerate(packed):
        x[i, :-1] = np.frombuffer(row.as_buffer(), "<f2")
    return x


def sample(rows: DataFrame, key: Column, label: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` rows with different ``key`` of each value of ``label`` (all if it has fewer), chosen by a hash.

    Of rows with the same key and label only one counts, so copies neither crowd out other rows nor add to them.
    """
    code = F.xxhash64(key, F.lit(seed))
    counts = {row[0]: row[1] for row in rows.select(label, code.alias("_code")).distinct().groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label).eqNullSafe(F.lit(value)), F.lit(min(1.0, most / n))).otherwise(share)
    chosen = rows.where(F.pmod(code, F.lit(1 << 20)) < share * (1 << 20))
    return chosen.withColumn("_code", code).dropDuplicates(["_code", label]).drop("_code")


def fit(x: np.ndarray, target: np.ndarray, hinge: bool, rows: np.ndarray | float = 1.0, decay: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights of a linear scorer over a :func:`matrix`, the bias last, by accelerated gradient descent.

    With ``hinge`` it is a support vector machine with squared hinge loss on targets of -1 and 1,
    else a logistic regression on targets between 0 and 1. The classes weigh alike. ``rows`` can be false
    for rows to leave out, which spares a copy of the others.
    """
    positive = rows * (target > 0 if hinge else target)
    negative = rows * (1.0 - (target > 0 if hinge else target))
    balance = (positive / max(positive.sum(), 1e-9) + negative / max(negative.sum(), 1e-9)) / 2
    weights = last = np.zeros(x.shape[1])
    rate = 0.25 if hinge else 2.0
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - last)
        score = x @ ahead.astype(x.dtype)
        slope = -2 * target * np.maximum(0, 1 - target * score) if hinge else sigmoid(score) - target
        gradient = x.T @ (slope * balance).astype(x.dtype) + decay * ahead
        last, weights = weights, ahead - rate * gradient
    return weights


def sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))
