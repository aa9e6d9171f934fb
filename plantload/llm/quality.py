"""A quality classifier on supervised subword embeddings.

A document is the mean of the vectors of its character n-grams, words and word pairs, all
hashed into one table; a softmax over that mean gives the label. Vectors and softmax are
learned together by stochastic gradient descent on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.llm.labelled import sample
from plantload.llm.words import CHUNK, texts, word_hashes

BITS = 17
GRAM = 4
SAMPLE = 3000
#: Probability from which a document counts as good.
LEAST = 0.3


@dataclass
class Model:
    """Per hashed n-gram, what it adds to the log-odds of label 1; and the log-odds of nothing."""

    odds: np.ndarray
    bias: float


def buckets(text: np.ndarray) -> Iterator[np.ndarray]:
    """The table rows of a text's n-grams, in pieces; their number follows the text's length.

    A pair of equal words is one n-gram whatever the word, so repetition has a vector.
    """
    shift = np.uint64(64 - BITS)
    for at in range(0, max(len(text) - GRAM + 1, 0), CHUNK):
        piece = text[at : at + CHUNK + GRAM - 1].astype(np.uint32)
        packed = piece[: len(piece) - GRAM + 1].copy()
        for i in range(1, GRAM):
            packed |= piece[i : len(piece) - GRAM + 1 + i] << np.uint32(8 * i)
        yield (packed * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    words, _ = word_hashes(text)
    yield words >> shift
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * np.uint64(3) + words[:-1])
    yield (pairs * np.uint64(0x9E3779B97F4A7C15)) >> shift


def learn(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, passes: int = 12, rate: float = 0.5, seed: int = 3) -> Model:
    """Fits vectors and softmax to ``(table rows, their shares, label)`` of each text."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << BITS, size)).astype(np.float32)
    out = rng.normal(0, 0.1, (2, size)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    n = np.bincount([label for *_, label in rows], minlength=2)
    weight = len(rows) / np.maximum(2 * n, 1)  # both labels count alike
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for i in rng.permutation(len(rows)):
            at, share, label = rows[i]
            mean = share @ table[at]
            odds = out @ mean + bias
            p = np.exp(odds - odds.max())
            error = p / p.sum()
            error[label] -= 1
            error *= step * weight[label]
            back = error @ out
            out -= np.outer(error, mean)
            bias -= error * 0.1
            table[at] -= np.outer(share, back) * 20  # shares are small, so rows need larger steps
    return Model(table @ (out[1] - out[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> Model:
    """Learns from at most ``most`` labelled documents of each label, over their whole texts."""

    def counted(batches):
        for batch in batches:
            found = []
            for text in texts(batch.column("text")):
                count = np.zeros(1 << BITS, np.int64)
                for piece in buckets(text):
                    count += np.bincount(piece.astype(np.int64), minlength=1 << BITS)
                at = np.flatnonzero(count)
                found.append((at.astype(np.int32), (count[at] / max(count.sum(), 1)).astype(np.float32)))
            yield pa.record_batch({
                "at": pa.array([a.tobytes() for a, _ in found], pa.binary()),
                "share": pa.array([s.tobytes() for _, s in found], pa.binary()), "label": batch.column("label"),
            })

    rows = sample(docs, labels, label, most).select("text", F.col("label").cast("int")).mapInArrow(counted, "at binary, share binary, label int")
    return learn([(np.frombuffer(r.at, np.int32), np.frombuffer(r.share, np.float32), r.label) for r in rows.toLocalIterator()])


def chances(column: pa.Array, model: Model) -> np.ndarray:
    """The probability of label 1 for each text, read as a whole."""
    odds = []
    for text in texts(column):
        total, n = 0.0, 0
        for piece in buckets(text):
            total += float(model.odds[piece].sum(dtype=np.float64))
            n += len(piece)
        odds.append(total / max(n, 1) + model.bias)
    return 1 / (1 + np.exp(-np.clip(np.array(odds), -30, 30)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every document: the probability of label 1.

    Null and empty texts get the score of no n-grams at all. Repeated rows are rows of their
    own; other columns are ignored.
    """

    def scored(batches):
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": chances(batch.column("text"), model)})

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: Model, least: float = LEAST) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""

    def kept(batches):
        for batch in batches:
            yield batch.filter(pa.array(chances(batch.column("text"), model) >= least))

    return docs.mapInArrow(kept, docs.schema)
