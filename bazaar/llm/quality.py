"""Text quality from weak labels.

Simple heuristics vote on every text: good, bad, or no opinion. Expectation-maximisation over how often
each combination of votes occurs estimates how reliable every heuristic is, without any true labels. The
resulting label probabilities then train a linear scorer on hashed words and word shapes, which also
judges texts on which the heuristics have no opinion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tokens import LOWER, NON_SPACE, SpanHashes, Words, blocks, byte_class, distinct, text_sums

BUCKET_BITS = 18

_UPPER, _SMALL = byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A), (0x80, 0xFF))
_SIGN = byte_class((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: Every letter as one of two letters, every digit as one digit, other bytes as they are.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[_UPPER], _SHAPE[_SMALL], _SHAPE[0x30:0x3A] = 0x41, 0x61, 0x30

#: (measure, bad below, good from, good up to, bad above), each measured over a whole text.
HEURISTICS = [
    ("words", 1, 30, np.inf, np.inf),
    ("bytes per word", 2, 3, 12, 18),
    ("share of capitals among letters", -1, 0, 0.15, 0.4),
    ("share of signs among bytes", -1, 0, 0.01, 0.04),
    ("share of different words", 0.15, 0.3, 1, 2),
    ("share of words that repeat the word before", -1, 0, 0.03, 0.15),
    ("share of words that close a sentence", -1, 0.005, 0.5, 0.8),
    ("share of exclamation marks among bytes", -1, 0, 0.01, 0.05),
]


def _measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words, np.ndarray]:
    """Every heuristic's measure for each text of a block, its words, and their hashes."""
    words = Words(data, offsets, NON_SPACE)
    hashes = SpanHashes(LOWER[data]).of(words.starts, words.ends)
    count = lambda table: np.diff(np.concatenate(([0], np.cumsum(table[data])))[offsets])
    size, n = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
    upper, small = count(_UPPER), count(_SMALL)
    owner = words.text
    own, _ = distinct(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    new = np.diff(np.maximum.accumulate(np.append(-1, own))) > 0
    again = np.zeros(len(words), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    last = data[words.ends - 1] if len(words) else data
    closes = (last == 0x2E) | (last == 0x21) | (last == 0x3F)
    sums = text_sums(np.stack([words.ends - words.starts, new, again, closes], axis=1), words.first)
    measured = [words.counts, sums[:, 0] / n, upper / np.maximum(upper + small, 1), count(_SIGN) / size, sums[:, 1] / n, sums[:, 2] / n, sums[:, 3] / n, count(byte_class((0x21, 0x21))) / size]
    return np.stack(measured, axis=1), words, hashes


def _votes(measures: np.ndarray) -> np.ndarray:
    """0 for bad, 1 for no opinion, 2 for good."""
    low, good, up, high = np.array([h[1:] for h in HEURISTICS]).T
    return np.where((measures < low) | (measures > high), 0, np.where((measures >= good) & (measures <= up), 2, 1))


def _features(data: np.ndarray, words: Words, hashes: np.ndarray) -> np.ndarray:
    """Two hashed features of every word: the word, and the shape of its ending together with
    whether it repeats the word before."""
    tail = SpanHashes(_SHAPE[data]).of(np.maximum(words.ends - 3, words.starts), words.ends)
    tail[1:] += (hashes[1:] == hashes[:-1]) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([hashes >> np.uint64(64 - BUCKET_BITS), tail >> np.uint64(64 - BUCKET_BITS)], axis=1).astype(np.int32)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text with each row of votes is good, by expectation-maximisation.

    ``counts`` says how many texts gave each row. Bad texts are bad in different ways, so there is
    one class of good texts and one of bad texts for each heuristic, at first those that it votes
    down. How often every heuristic votes which way in each class is then learned.
    """
    down = (votes == 0).astype(float)
    some = down.sum(axis=1, keepdims=True)
    share = np.column_stack([np.where(some > 0, 0.1, 1.0), 0.9 * down / np.maximum(some, 1)])
    onehot = np.eye(3)[votes]
    for _ in range(rounds):
        before = share
        mass = share * counts[:, None]
        rates = np.einsum("pc,phv->chv", mass, onehot) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        logs = np.einsum("phv,chv->pc", onehot, np.log(rates)) + np.log(mass.sum(axis=0) + 0.1)
        share = np.exp(logs - logs.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        if np.abs(share - before).max(initial=0) < 1e-6:
            break
    return share[:, 0]


class QualityModel:
    """Label probability of each combination of votes, and the trained scorer's weights."""

    def __init__(self, labels: np.ndarray, weights: np.ndarray, bias: float):
        self.labels, self.weights, self.bias = labels, weights, bias


_POWERS = 3 ** np.arange(len(HEURISTICS))


def train(docs: DataFrame, text: str, sample: int = 2000, rounds: int = 40) -> QualityModel:
    """Estimate the heuristics on all texts and fit the scorer on at most ``sample`` of them.

    A hash of the text picks the sample, in which a repeated text stands once. A null text counts as empty. Without texts every text
    scores one half.
    """

    def combination(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([_votes(_measures(d, o)[0]) @ _POWERS for _, d, o in blocks(texts)] or [np.zeros(0, np.int64)]).astype(np.int64))

    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = texts.select(F.arrow_udf(combination, "long")("text").alias("votes")).groupBy("votes").count().toArrow()
    labels = np.full(3 ** len(HEURISTICS), 0.5)
    seen = found.column("votes").to_numpy()
    if len(seen):
        labels[seen] = estimate(seen[:, None] // _POWERS % 3, found.column("count").to_numpy())
    weights, bias = np.zeros(1 << BUCKET_BITS), 0.0
    squares, bias_square = np.full_like(weights, 1e-8), 1e-8
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    rows = hashed.filter(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).orderBy("hash").toArrow()
    parts, sizes, goals = [np.zeros((0, 2), np.int32)], [], []
    for _, data, offsets in blocks(rows.column("text").combine_chunks()) if len(rows) else ():
        measures, words, hashes = _measures(data, offsets)
        parts.append(_features(data, words, hashes))
        sizes.append(words.counts)
        goals.append(labels[_votes(measures) @ _POWERS])
    features = np.concatenate(parts)
    if len(features):
        size, goal = np.concatenate(sizes), np.concatenate(goals)
        first, owner = np.concatenate(([0], np.cumsum(size))), np.repeat(np.arange(len(size)), size)
        for _ in range(rounds):
            z = 10 * text_sums(weights[features].sum(axis=1), first) / np.maximum(size, 1) + bias
            slope = 1 / (1 + np.exp(-np.clip(z, -40, 40))) - goal
            each = (10 * slope / np.maximum(size, 1))[owner]
            gradient = np.bincount(features[:, 0], each, len(weights)) + np.bincount(features[:, 1], each, len(weights)) + 1e-3 * weights
            squares += gradient**2
            bias_square += slope.sum() ** 2
            weights -= 0.3 * gradient / np.sqrt(squares)
            bias -= 0.3 * slope.sum() / np.sqrt(bias_square)
    return QualityModel(labels, weights.astype(np.float32), float(bias))


def quality(text: Column, model: QualityModel) -> Column:
    """The quality of a text column, as a struct.

    ``score``, from 0 (bad) to 1 (good), is the trained scorer's; ``weak_label`` is the probability
    that the heuristics' votes alone give. A null or empty text is scored as one without words.
    """

    @F.arrow_udf("struct<score:double,weak_label:double>")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros((2, len(texts)))
        for row, data, offsets in blocks(texts):
            measures, words, hashes = _measures(data, offsets)
            each = model.weights[_features(data, words, hashes)].sum(axis=1)
            z = 10 * text_sums(each, words.first) / np.maximum(words.counts, 1) + model.bias
            out[0, row : row + len(z)] = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
            out[1, row : row + len(z)] = model.labels[_votes(measures) @ _POWERS]
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["score", "weak_label"])

    return score(text)
