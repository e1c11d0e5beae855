"""A byte-level convolutional network in numpy that scores the quality of whole texts.

A text's UTF-8 bytes are cut into chunks that overlap by one filter width less a byte, so that
every window of the text lies in exactly one chunk and none is left out.  Each filter adds one
learned weight per byte value and position.  Its largest response in each chunk is kept; the
mean and the largest of these over all chunks then go into one logistic output.

The network is fitted on at most TRAINING_ROWS labelled rows, those with the smallest hashes of
their ids; everything else about it is learned from these rows.

Defined cases: a null or empty text is one chunk of padding and gets a score too; a repeated
row gets its score again; without labelled rows every text scores one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = 16
WIDTH = 6
CHUNK = 256
PADDING = 256  # stands for "no byte"
TRAINING_ROWS = 6000
STEPS = 1000  # batches in a fit, however many rows it has
BATCH = 48
CHUNKS_A_TEXT = 8  # random chunks of a text in each pass of the fit; scores use all chunks
CHUNKS_AT_ONCE = 64


def chunks(text: str | None) -> np.ndarray:
    """All chunks of a text, one per row, with the bytes that the last windows reach into."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    count = max(1, -(-len(raw) // CHUNK))
    padded = np.full(count * CHUNK + WIDTH - 1, PADDING, np.int16)
    padded[: len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


def responses(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each filter's response at each window: (chunk, window, filter)."""
    out = weights[0][rows[:, :CHUNK]]
    for t in range(1, WIDTH):
        out += weights[t][rows[:, t : t + CHUNK]]
    return out


@dataclass
class QualityNet:
    weights: np.ndarray  # (position, byte value, filter)
    bias: np.ndarray  # (filter)
    top: np.ndarray  # over the filters' means, then their maxima, then a constant

    @classmethod
    def untrained(cls, seed: int = 7) -> QualityNet:
        rng = np.random.default_rng(seed)
        weights = rng.normal(0, 0.3, (WIDTH, PADDING + 1, FILTERS)).astype(np.float32)
        return cls(weights, np.full(FILTERS, -0.5, np.float32), np.zeros(2 * FILTERS + 1, np.float32))

    def score(self, text: str | None) -> float:
        """The probability that a text is of good quality."""
        rows = chunks(text)
        total, most = np.zeros(FILTERS), np.zeros(FILTERS)
        for i in range(0, len(rows), CHUNKS_AT_ONCE):
            pooled = np.maximum(responses(rows[i : i + CHUNKS_AT_ONCE], self.weights).max(axis=1) + self.bias, 0)
            total += pooled.sum(axis=0)
            most = np.maximum(most, pooled.max(axis=0))
        logit = np.concatenate([total / len(rows), most, [1.0]]) @ self.top
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    def gradients(self, rows: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss; ``owner`` is the text of each chunk, in order."""
        found = responses(rows, self.weights)
        where = found.argmax(axis=1)
        raw = np.take_along_axis(found, where[:, None], axis=1)[:, 0] + self.bias
        pooled = np.maximum(raw, 0)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(np.append(first, len(owner)))[:, None]
        most = np.maximum.reduceat(pooled, first)
        features = np.hstack([np.add.reduceat(pooled, first) / sizes, most, np.ones((len(first), 1), np.float32)])
        error = (1 / (1 + np.exp(-np.clip(features @ self.top, -30, 30))) - labels) / len(labels)
        back = (error[:, None] * self.top[:FILTERS] / sizes)[owner]
        back += (error[:, None] * self.top[FILTERS:-1])[owner] * (pooled == most[owner])
        back *= raw > 0
        at = where[:, None] + np.arange(WIDTH)[:, None]  # (chunk, position, filter): bytes under each largest response
        values = np.take_along_axis(rows[:, :, None].astype(np.int64), at, axis=1)
        cells = (np.arange(WIDTH)[:, None] * (PADDING + 1) + values) * FILTERS + np.arange(FILTERS)
        spread = np.broadcast_to(back[:, None], cells.shape)
        step = np.bincount(cells.ravel(), spread.ravel(), self.weights.size).reshape(self.weights.shape)
        return [step, back.sum(axis=0), features.T @ error]

    def fit(self, texts: list[str | None], labels: np.ndarray, seed: int = 7) -> QualityNet:
        """Adam on random batches of texts."""
        rng = np.random.default_rng(seed)
        cut = [chunks(t) for t in texts]
        params = [self.weights, self.bias, self.top]
        moments = [(np.zeros(p.shape), np.zeros(p.shape)) for p in params]
        done = 0
        while done < STEPS:
            order = rng.permutation(len(texts))
            for i in range(0, len(order), BATCH):
                batch = order[i : i + BATCH]
                picked = [c if len(c) <= CHUNKS_A_TEXT else c[rng.choice(len(c), CHUNKS_A_TEXT, replace=False)] for c in (cut[j] for j in batch)]
                owner = np.repeat(np.arange(len(batch)), [len(c) for c in picked])
                done += 1
                rate = 0.02 * max(0.02, 1 - done / STEPS)
                for p, g, (m, v) in zip(params, self.gradients(np.concatenate(picked), owner, labels[batch]), moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= (rate * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-8)).astype(np.float32)
        return self


def held_out(id_col: str) -> Column:
    """Whether a row's label is kept from the fit."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityNet:
    """A network fitted on at most ``rows`` labelled documents that are not held out."""
    known = labels.where(~held_out("doc_id") & F.col("quality").isNotNull()).select("doc_id", "quality")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(rows).toPandas()
    if sample.empty:
        return QualityNet.untrained()
    return QualityNet.untrained().fit(sample["text"].tolist(), sample["quality"].to_numpy(np.float32))


def with_score(docs: DataFrame, net: QualityNet, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(score_col, scored(F.col(text_col)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and predicted label of every document."""
    scored = with_score(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the network scores below one half."""
    return with_score(docs, train(docs, labels), score_col="_quality").where("_quality >= 0.5").drop("_quality")
