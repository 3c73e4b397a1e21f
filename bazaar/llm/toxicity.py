"""Toxicity scores from document labels by multiple-instance learning.

A document is toxic if any of its sentences is: its score is the noisy-or of its sentences' scores, each
a logistic function of hashed words and
word beginnings, which inflected forms of a word share. Training sees only the labels of whole documents and so learns by
itself which sentences, and which words in them, make a document toxic. The bias takes up the labels that
no word explains; a sentence counts only by what its words add to it, so length alone makes no text toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tokens import ALPHANUMERIC, LOWER, SpanHashes, Words, blocks, byte_class, runs

BUCKET_BITS = 20
STEM_BYTES = 6
_ENDS = byte_class((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, the hashes of each word and of its beginning, the first word of each
    sentence, and each sentence's text."""
    words = Words(data, offsets, ALPHANUMERIC)
    ended = np.concatenate(([0], np.cumsum(_ENDS[data])))[words.starts]
    text = words.text
    opens = np.flatnonzero(np.concatenate((np.ones(min(len(words), 1), bool), (ended[1:] != ended[:-1]) | (text[1:] != text[:-1]))))
    spans = SpanHashes(LOWER[data])
    stems = spans.of(words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)) * np.uint64(0x9E3779B97F4A7C15)
    return words, np.stack([spans.of(words.starts, words.ends), stems], axis=1), opens, text[opens]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _features(texts: pa.Array) -> pa.Array:
    """Hashed features of each text, their number in each sentence, and the least hash of any
    three words in a row, which texts that are nearly the same share."""
    out = []
    for _, data, offsets in blocks(texts):
        words, hashes, opens, owner = _sentences(data, offsets)
        buckets, sizes = _bucket(hashes), 2 * np.diff(np.append(opens, len(words))).astype(np.int32)
        bounds = np.searchsorted(owner, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            own = hashes[words.first[i] : words.first[i + 1], 0]
            least = runs(own, min(3, max(len(own), 1))).min(initial=np.uint64((1 << 64) - 1))
            out.append((buckets[words.first[i] : words.first[i + 1]].tobytes(), sizes[bounds[i] : bounds[i + 1]].tobytes(), int(least.view(np.int64))))
    columns = list(zip(*out)) or [(), (), ()]
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64())], ["words", "sentences", "sketch"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class ToxicityModel:
    """Weights of the hashed words that tell toxic sentences from others, and the common bias."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float):
        self.buckets, self.weights, self.bias = buckets, weights, bias

    def table(self) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.weights
        return table


def train(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
    per_class: int = 3000, vocabulary: int = 2048, rounds: int = 300,
) -> ToxicityModel:
    """Fit a model on documents labelled 0 or 1.

    At most ``per_class`` documents of each label take part, chosen by a hash of their keys, and are
    weighted back to the true share of each label; of texts that are nearly the same one takes
    part, so that copies of a toxic text don't make its harmless words suspicious. Rows with a null
    key or another label are left out. Without examples of both labels every text scores 0.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("label")).distinct()
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -40.0)
    features = F.arrow_udf(_features, "struct<words:binary,sentences:binary,sketch:long>")
    some = [known.filter(F.col("label") == y).orderBy(F.xxhash64("key"), "key").limit(per_class) for y in (0, 1)]
    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(some[0].unionByName(some[1])), "key")
        .select("key", "label", features("text").alias("f"))
        .select("key", "label", "f.*")
        .toArrow()
        .sort_by([("key", "ascending"), ("sketch", "ascending")])
    )
    sketches = rows.column("sketch").to_numpy()
    _, first = np.unique(sketches, return_index=True)
    rows = rows.take(pa.array(np.sort(first)))
    y = rows.column("label").to_numpy().astype(float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -40.0)
    words = [np.frombuffer(x, np.int32) for x in rows.column("words").to_pylist()]
    sizes = [np.frombuffer(x, np.int32) for x in rows.column("sentences").to_pylist()]
    in_docs = np.zeros((2, 1 << BUCKET_BITS))
    for seen, toxic in zip(words, y):
        in_docs[int(toxic)][np.unique(seen)] += 1
    of = np.array([len(y) - y.sum(), y.sum()])
    share = (in_docs + 0.5) / (of[:, None] + 1)
    pooled = (in_docs.sum(axis=0) + 1) / (of.sum() + 2)
    gain = (in_docs[1] * np.log(share[1] / pooled) + in_docs[0] * np.log(share[0] / pooled)) * (share[1] > share[0])
    chosen = np.sort(np.argsort(-gain, kind="stable")[:vocabulary])
    chosen = chosen[gain[chosen] > 8]
    place = np.full(1 << BUCKET_BITS, -1, np.int64)
    place[chosen] = np.arange(len(chosen))

    sentence_of = np.repeat(np.arange(len(y)), [len(s) for s in sizes])
    flat = place[np.concatenate(words)] if words else np.zeros(0, np.int64)
    sentence = np.repeat(np.arange(len(sentence_of)), np.concatenate(sizes))
    used = flat >= 0
    flat, sentence = flat[used], sentence[used]
    weight = np.where(y == 1, totals[1] / y.sum(), totals[0] / (len(y) - y.sum()))
    weight /= weight.sum()
    theta = np.zeros(len(chosen) + 1)
    theta[-1] = -6.0
    first_moment, second_moment = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = np.bincount(sentence, theta[flat], len(sentence_of)) + theta[-1]
        p = _sigmoid(z)
        clean = np.exp(np.bincount(sentence_of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(y)))
        pull = np.where(y == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0) * weight
        slope = p * pull[sentence_of]
        gradient = np.append(np.bincount(flat, slope[sentence], len(chosen)), slope.sum())
        gradient[:-1] += 1e-6 * theta[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        theta -= 0.1 * (first_moment / (1 - 0.9**step)) / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(chosen, theta[:-1], float(theta[-1]))


def toxicity(text: Column, model: ToxicityModel, offending: float = 0.5) -> Column:
    """``score`` of each text and its ``sentences`` that score at least ``offending``, as a struct.

    The score, from 0 to 1, is the probability that some sentence is toxic; sentences are given as
    character ranges from the first to the last of their words, with their own scores. A sentence
    without a telling word adds nothing. A null or empty text has no sentence and scores 0.
    """
    table: list[np.ndarray] = []
    background = float(_sigmoid(np.float64(model.bias)))

    @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        if not table:
            table.append(model.table())
        scores = np.zeros(len(texts))
        located: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, data, offsets in blocks(texts):
            words, hashes, opens, owner = _sentences(data, offsets)
            if not len(words):
                continue
            p = _sigmoid(np.add.reduceat(table[0][_bucket(hashes)].sum(axis=1, dtype=float), opens) + model.bias)
            p = np.maximum(p - background, 0) / (1 - background)
            scores[row : row + len(offsets) - 1] = 0 - np.expm1(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(offsets) - 1))
            ends = words.ends[np.append(opens[1:], len(words)) - 1]
            for s in np.flatnonzero(p >= offending).tolist():
                start, own = words.starts[opens[s]], offsets[owner[s]]
                before = len(data[own:start].tobytes().decode("utf-8", "replace"))
                length = len(data[start : ends[s]].tobytes().decode("utf-8", "replace"))
                located[row + owner[s]].append({"start": before, "end": before + length, "score": float(p[s])})
        sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(located, pa.list_(sentence))], ["score", "sentences"])

    return score(text)
