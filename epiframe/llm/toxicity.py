"""Toxicity scores from subword embeddings, for texts of any length.

A word is the bag of its character n-grams of four to eight bytes, word ends
included, so an unseen misspelling still shares most of its vectors with words
that were seen. A window of five words is the average of its n-grams' vectors,
which a linear softmax judges; vectors and softmax are trained together. A
document is as toxic as its worst window: one insult in a long text counts.

Labels name documents, not windows. Training therefore starts from each toxic
document's window with the most telling n-grams, then alternates between
fitting and choosing again the worst window of every document, clean ones too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.wordhash import mix, word_starts

SIZES = (4, 5, 6, 7, 8)
BUCKET_BITS = 19
WINDOW_WORDS = 5
DIMENSIONS = 8
ROUNDS, STEPS = 4, 40
CHUNK_BYTES = 1 << 20

_CODES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_CODES[65:91] = _CODES[97:123]
_CODES[9:14] = _CODES[32]
_BASES = [np.uint32(pow(0x01000193, j, 1 << 32)) for j in range(max(SIZES))]


@dataclass
class Model:
    """``weights``: what each n-gram adds to a window's log-odds before averaging; then a linear scale."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.intercept, -700, 700)))


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer with a space around each, and where each begins and ends."""
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.frombuffer(b" " + b" ".join(texts) + b" " * 2, np.uint8), ends + 1


def _ngrams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the bucket of the n-gram at each byte, and whether it lies within one word and its ends."""
    codes, space = _CODES[data], (data == 32) | ((data >= 9) & (data <= 13))
    inner = ~space
    total = codes.copy()
    whole = np.ones(len(data), bool)
    for n in range(2, max(SIZES) + 1):
        stop = len(data) - n + 1
        if stop <= 0:
            return
        total = total[:stop] + codes[n - 1 :] * _BASES[n - 1]
        if n > 2:
            whole = whole[:stop] & inner[n - 2 : n - 2 + stop]
        if n in SIZES:
            spread = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield spread >> np.uint32(32 - BUCKET_BITS), whole[:stop]


def _windows(data: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's average weight and byte range, and each text's offsets in them."""
    total, count = np.zeros(len(data) + 1), np.zeros(len(data) + 1)
    for bucket, whole in _ngrams(data):
        total[1 : len(bucket) + 1] += np.where(whole, weights[bucket], 0)
        count[1 : len(bucket) + 1] += whole
    total, count = np.cumsum(total), np.cumsum(count)
    starts = word_starts(data, np.array([0, len(data)]))
    rows = np.searchsorted(starts, ends)
    last = np.repeat(rows[1:], np.diff(rows))
    after = np.minimum(np.arange(len(starts)) + WINDOW_WORDS, last)
    low = starts - 1
    high = np.where(after < last, starts[np.minimum(after, len(starts) - 1)] - 1, np.repeat(ends[1:], np.diff(rows)) - 2)
    high = np.maximum(high, low + 1)
    return (total[high] - total[low]) / np.maximum(count[high] - count[low], 1), low, high, rows


def _worst(average: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each text's highest window average; 0 for texts without words."""
    out, some = np.zeros(len(rows) - 1), np.diff(rows) > 0
    if some.any():
        out[some] = np.maximum.reduceat(average, rows[:-1][some])
    return out


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk: list[bytes] = []
    size = 0
    for t in texts:
        chunk.append(t)
        size += len(t)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def worst_windows(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Each text's highest average weight over a window."""
    parts = []
    for chunk in _chunks(texts):
        average, _, _, rows = _windows(*_joined(chunk), weights)
        parts.append(_worst(average, rows))
    return np.concatenate(parts) if parts else np.zeros(0)


def _picked(texts: list[bytes], weights: np.ndarray) -> list[np.ndarray]:
    """The n-gram buckets of each text's worst window; none for texts without words."""
    out = []
    for chunk in _chunks(texts):
        data, ends = _joined(chunk)
        average, low, high, rows = _windows(data, ends, weights)
        for a, b in zip(rows[:-1], rows[1:]):
            if a == b:
                out.append(np.zeros(0, np.uint32))
                continue
            k = a + int(np.argmax(average[a:b]))
            found = [bucket[whole] for bucket, whole in _ngrams(data[low[k] : high[k] + 1])]
            out.append(np.concatenate(found) if found else np.zeros(0, np.uint32))
    return out


def _telling(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """For each n-gram bucket, the log-odds that a text with it is toxic rather than clean."""
    seen = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for text, label in zip(texts, toxic):
        found = [bucket[whole] for bucket, whole in _ngrams(_joined([text])[0])]
        seen[int(label), np.unique(np.concatenate(found))] += 1
    n = np.maximum([(~toxic).sum(), toxic.sum()], 1)[:, None]
    share = (seen + 0.5) / (n + 1)
    return np.log(share[1] / share[0]) * (seen.sum(axis=0) >= 3)


def _fit(bags: list[np.ndarray], toxic: np.ndarray, vectors: np.ndarray, softmax: np.ndarray) -> None:
    """Gradient steps on both the n-gram vectors and the softmax, classes weighted alike (Adam)."""
    use = np.flatnonzero([len(b) > 0 for b in bags])
    sizes = np.array([len(bags[i]) for i in use], np.float32)
    grams = np.concatenate([bags[i] for i in use])
    ids = np.unique(grams)
    local = np.searchsorted(ids, grams).astype(np.int32)
    bag = np.repeat(np.arange(len(use), dtype=np.int32), sizes.astype(int))
    y = np.stack([~toxic[use], toxic[use]], axis=1).astype(np.float32)
    weight = (y / np.maximum(y.sum(axis=0), 1)).sum(axis=1)[:, None] / 2
    starts = np.concatenate([[0], np.cumsum(sizes.astype(int))[:-1]])
    own = vectors[ids]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (own, softmax)]
    for step in range(1, STEPS + 1):
        mean = np.stack([np.add.reduceat(column[local], starts) for column in own.T], axis=1) / sizes[:, None]
        logit = mean @ softmax[:-1] + softmax[-1]
        p = np.exp(logit - logit.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - y) * weight
        back = error @ softmax[:-1].T / sizes[:, None]
        grad = np.stack([np.bincount(local, column[bag], len(ids)).astype(np.float32) for column in back.T], axis=1)
        grads = [grad + 1e-6 * own, np.vstack([mean.T @ error, error.sum(axis=0)]) + 1e-4 * softmax]
        for parameter, g, (m, v) in zip((own, softmax), grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            parameter -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    vectors[ids] = own


def _calibrated(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn worst-window averages into log-odds (logistic regression by Newton steps)."""
    scale = worst.std() or 1.0
    x = np.stack([worst / scale, np.ones(len(worst))], axis=1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - toxic) + 1e-2 * w)
    return float(w[0] / scale), float(w[1])


def train(texts: list[bytes], toxic: np.ndarray) -> Model:
    """Fit on labelled texts; every fourth one is left out and sets the scale of the scores.

    Without texts of both classes nothing can be learned, and every score is next to 0.
    """
    toxic = np.asarray(toxic, bool)
    aside = np.arange(len(texts)) % 4 == 3
    if min(toxic[~aside].sum(), (~toxic[~aside]).sum(), toxic[aside].sum(), (~toxic[aside]).sum()) == 0:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, -np.inf)
    own, labels = [t for t, a in zip(texts, aside) if not a], toxic[~aside]
    random = np.random.default_rng(7)
    vectors = 0.1 * random.standard_normal((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS + 1, 2)).astype(np.float32)
    weights, clean = _telling(own, labels), []
    for _ in range(ROUNDS):
        picked = _picked(own, weights)
        toxic_now = [bag for bag, label in zip(picked, labels) if label]
        clean += [bag for bag, label in zip(picked, labels) if not label]
        _fit(toxic_now + clean, np.arange(len(toxic_now) + len(clean)) < len(toxic_now), vectors, softmax)
        weights = vectors @ (softmax[:-1, 1] - softmax[:-1, 0])
        unseen = np.ones(1 << BUCKET_BITS, bool)
        unseen[np.concatenate(toxic_now + clean)] = False
        weights[unseen] = 0
    slope, intercept = _calibrated(worst_windows([t for t, a in zip(texts, aside) if a], weights), toxic[aside])
    return Model(weights.astype(np.float32), slope, intercept)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_toxic: int = 2_000, most_clean: int = 4_000
) -> Model:
    """Train on up to ``most_toxic`` and ``most_clean`` documents, chosen by a hash of their id, by ``labels`` (id, toxic).

    Rows without an id or label teach nothing; an id with several labels is toxic if one says so.
    """
    ids = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    chosen = None
    for label, most in ((1, most_toxic), (0, most_clean)):
        part = ids.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    sample = texts.join(chosen, "id").orderBy(F.xxhash64("id"), "id", F.xxhash64("text")).toPandas()
    return train([t.encode() for t in sample["text"]], sample["toxic"].to_numpy() == 1)


def toxicity_score(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """A function of a text column that gives each text's score from 0 to 1.

    Null and blank texts score like a text without any cue.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        worst = worst_windows([(t or "").encode() for t in texts], shared.value.weights)
        return pd.Series(shared.value.probability(worst))

    return score
