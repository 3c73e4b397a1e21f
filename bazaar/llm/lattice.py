"""Log-probability of texts under a subword unigram model, summed over all segmentations.

The pieces are those of an existing vocabulary. A word's probability is the sum over every way to write it
as pieces, found by a forward recursion over its bytes in log space, for many words at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.tokens import LOWER, NON_SPACE, SpanHashes, Words, blocks, distinct, ragged, text_sums

_FILTER_BITS = 20
#: Bytes from which a word is scored by itself, and stretches into which it is cut to learn from it.
_LONG = 512


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a sentencepiece file as bytes, a leading space marking the start of a word, and
    first log-weights that fall with the rank its scores give them. All 256 bytes are included."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
            continue
        piece = model.id_to_piece(i).replace("▁", " ")
        if piece.strip(" ") and " " not in piece[1:] and piece == piece.lower():
            pieces.setdefault(piece.encode(), -np.log(10 - model.get_score(i)))
    lowest = min(pieces.values(), default=0.0) - 5
    for byte in range(256):
        pieces.setdefault(bytes([byte]), lowest)
    names = sorted(pieces)
    weights = np.array([pieces[p] for p in names])
    return names, weights - np.logaddexp.reduce(weights)


class Lattice:
    """All segmentations of words into weighted pieces."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        ends = np.cumsum([len(p) for p in pieces])
        hashes = SpanHashes(np.frombuffer(b"".join(pieces), np.uint8)).of(np.concatenate(([0], ends[:-1])), ends)
        self.order = np.argsort(hashes)
        self.keys, self.weights = hashes[self.order], weights[self.order]
        self.longest = max(map(len, pieces))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.seen: tuple[np.ndarray, np.ndarray] | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "seen": None}

    def _edges(self, hashes: SpanHashes, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(end, bytes, words, pieces) of every piece in the words, by its end; longest words first."""
        for end in range(1, int(lengths[0]) + 1):
            at = starts[: np.searchsorted(-lengths, -end, "right")] + end
            for n in range(1, min(end, self.longest) + 1):
                key = hashes.of(at - n, at)
                word = np.flatnonzero(self.filter[key >> np.uint64(64 - _FILTER_BITS)])
                piece = np.searchsorted(self.keys, key[word]).clip(max=len(self.keys) - 1)
                real = self.keys[piece] == key[word]
                if real.any():
                    yield end, n, word[real], piece[real]

    def _groups(self, words: list[np.ndarray] | np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """The words, longest first, in groups whose tables stay small."""
        order = np.argsort(-lengths, kind="stable")
        row = 0
        while row < len(order):
            stop = row + max(1, (1 << 22) // (int(lengths[order[row]]) + 1))
            yield order[row:stop]
            row = stop

    def log_probabilities(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability; the bytes of a word begin with its space."""
        hashes, lengths, out = SpanHashes(data), ends - starts, np.zeros(len(starts))
        for i in np.flatnonzero(lengths > _LONG):
            out[i] = self._long_word(hashes, int(starts[i]), int(lengths[i]))
        short = np.flatnonzero(lengths <= _LONG)
        starts, lengths = starts[short], lengths[short]
        for own in self._groups(starts, lengths):
            table = np.full((int(lengths[own[0]]) + 1, len(own)), -np.inf)
            table[0] = 0
            for end, n, word, piece in self._edges(hashes, starts[own], lengths[own]):
                table[end, word] = np.logaddexp(table[end, word], table[end - n, word] + self.weights[piece])
            out[short[own]] = table[lengths[own], np.arange(len(own))]
        return out

    def _long_word(self, hashes: SpanHashes, start: int, length: int) -> float:
        """Natural log of the probability of one word.

        All pieces of a length are looked up at once, so that only sums are left to do byte by byte. These are kept
        within range by taking out their size every few bytes.
        """
        ends, sizes, weights = [], [], []
        for n in range(1, min(length, self.longest) + 1):
            at = np.arange(n, length + 1)
            key = hashes.of(start + at - n, start + at)
            piece = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
            real = self.keys[piece] == key
            ends.append(at[real])
            sizes.append(np.full(int(real.sum()), n))
            weights.append(np.exp(self.weights[piece[real]]))
        order = np.argsort(np.concatenate(ends), kind="stable")
        end, size, weight = (np.concatenate(x)[order].tolist() for x in (ends, sizes, weights))
        ahead, taken_out, done = [1.0] + [0.0] * length, 0.0, 0
        for e, n, w in zip(end, size, weight):
            if e >= done + 16:
                recent = slice(max(e - self.longest, 0), e)
                largest = max(ahead[recent])
                ahead[recent] = [x / largest for x in ahead[recent]]
                taken_out += np.log(largest)
                done = e
            ahead[e] += ahead[e - n] * w
        return float(np.log(ahead[length]) + taken_out)

    def expected(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, in the vocabulary's order, over words with these counts.

        A long word counts as several that follow each other.
        """
        cuts = np.maximum(-(-(ends - starts) // _LONG), 1)
        stretch = ragged(np.zeros(len(cuts), np.int64), cuts)
        starts, ends, counts = np.repeat(starts, cuts) + stretch * _LONG, np.repeat(ends, cuts), np.repeat(counts, cuts)
        ends = np.minimum(starts + _LONG, ends)
        hashes, lengths, uses = SpanHashes(data), ends - starts, np.zeros(len(self.keys))
        for own in self._groups(starts, lengths):
            edges = list(self._edges(hashes, starts[own], lengths[own]))
            ahead = np.full((int(lengths[own[0]]) + 1, len(own)), -np.inf)
            ahead[0] = 0
            for end, n, word, piece in edges:
                ahead[end, word] = np.logaddexp(ahead[end, word], ahead[end - n, word] + self.weights[piece])
            back = np.full_like(ahead, -np.inf)
            back[lengths[own], np.arange(len(own))] = 0
            total = ahead[lengths[own], np.arange(len(own))]
            for end, n, word, piece in reversed(edges):
                step = back[end, word] + self.weights[piece]
                back[end - n, word] = np.logaddexp(back[end - n, word], step)
                uses += np.bincount(piece, np.exp(ahead[end - n, word] + step - total[word]) * counts[own][word], len(uses))
        out = np.empty_like(uses)
        out[self.order] = uses
        return out

    def words(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``log_probabilities`` of distinct words of a text; the latest in each of 2**20 places is remembered."""
        if self.seen is None:
            self.seen = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20)
        known, values = self.seen
        place = (hashes >> np.uint64(44)).astype(np.int64)
        out = values[place]
        new = np.flatnonzero(known[place] != hashes)
        if len(new):
            out[new] = self.log_probabilities(*spaced(data, starts[new], ends[new]))
            slots, last = np.unique(place[new][::-1], return_index=True)
            chosen = new[::-1][last]
            known[slots], values[slots] = hashes[chosen], out[chosen]
        return out


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words copied one after another, each after a space: bytes, starts and ends."""
    lengths = ends - starts + 1
    stops = np.cumsum(lengths)
    out = data[np.maximum(ragged(starts - 1, lengths), 0)]
    out[stops - lengths] = 0x20
    return out, stops - lengths, stops


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each word stands in ``docs``, as (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0), 1 << 22):
                data = LOWER[data]
                words = Words(data, offsets, NON_SPACE)
                codes, first = distinct(SpanHashes(data).of(words.starts, words.ends))
                starts, ends = words.starts[first], words.ends[first]
                bounds = np.concatenate(([0], np.cumsum(ends - starts)))
                packed = data[ragged(starts, ends - starts)]
                names = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([names, pa.array(np.bincount(codes, minlength=len(first)))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if len(column) else np.zeros(0, np.uint8)
    return data, bounds[:-1], bounds[1:]


def _learned(counts: DataFrame, pieces: list[bytes], weights: np.ndarray, texts: int, rounds: int) -> tuple[np.ndarray, float]:
    """Piece weights after some rounds of expectation maximisation, and that of a text's end."""
    end = -np.log(2.0)
    for _ in range(rounds):
        lattice = Lattice(pieces, weights)

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(pieces))
            for batch in batches:
                uses += lattice.expected(*spaced(*_joined(batch.column("word"))), batch.column("n").to_numpy())
            found = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses[found])], ["piece", "uses"])

        rows = counts.mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.full(len(pieces), 0.01)
        uses[rows.column("piece").to_numpy()] += rows.column("uses").to_numpy()
        total = uses.sum() + texts + 0.01
        weights, end = np.log(uses / total), np.log((texts + 0.01) / total)
    return weights, end


def text_scores(
    docs: DataFrame, key: str, text: str, learn_from: Column, vocabulary_file: str, common: int = 200_000, rounds: int = 1,
) -> DataFrame:
    """Score every text under a word model and under the subword lattice, both learned from some.

    ``learn_from`` says which rows teach (null: none). Words are runs of anything but ASCII white
    space, A-Z in lower case; a text ends with one more token, its end. Columns: the key,
    ``n_tokens``, ``n_known`` (tokens met while learning), ``train_tokens``, ``word_score`` (log10
    under word frequencies, 0.1 added to each count) and ``score`` (log10 under the lattice).

    Up to ``common`` of the most frequent words are looked up in memory, the rest by a join, so the number of
    different words has no limit. A null text counts as empty and has its end only; repeated rows
    are scored each; an empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("teaches"))
    taught = rows.filter("teaches")
    counts = stored(_word_counts(taught))
    texts = taught.count()
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, scale = n + texts, np.log10(n + texts + 0.1 * (v + (texts > 0) + 1))
    pieces, weights = vocabulary(vocabulary_file)
    weights, end = _learned(counts, pieces, weights, texts, rounds)
    lattice = Lattice(pieces, weights)

    @F.arrow_udf("long")
    def word_hash(words: pa.Array) -> pa.Array:
        data, starts, ends = _joined(words)
        return pa.array(SpanHashes(data).of(starts, ends).view(np.int64)) if len(words) else pa.array([], pa.int64())

    hashed = counts.select(word_hash("word").alias("word"), "n")
    size = F.floor(F.log2("n") * 8)  # words by frequency, in a few hundred steps
    steps, least = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect(), None
    for step, words in zip(steps, accumulate(r["count"] for r in steps)):
        least = step["size"] if words <= common else least
    top = hashed.filter(size >= F.lit(least)).toArrow()
    by_hash = np.argsort(top.column("word").to_numpy().view(np.uint64))
    top_words = top.column("word").to_numpy().view(np.uint64)[by_hash]
    top_logs = np.log10(top.column("n").to_numpy()[by_hash] + 0.1)
    end_log, end_known = np.log10(texts + 0.1), int(texts > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(top_words)
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                data = LOWER[data]
                words = Words(data, offsets, NON_SPACE)
                hashes = SpanHashes(data).of(words.starts, words.ends)
                codes, first = distinct(hashes)
                at = index.get_indexer(hashes[first])
                logs = np.where(at >= 0, np.append(top_logs, 0)[at], 0)[codes]
                model = lattice.words(data, hashes[first], words.starts[first], words.ends[first])[codes] if len(words) else np.zeros(0)
                rare = (at < 0)[codes]
                lists = np.concatenate(([0], np.cumsum(rare)))[words.first].astype(np.int32)
                n_tokens = words.counts + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key")[row : row + len(n_tokens)], pa.array(n_tokens), pa.array(n_tokens - np.diff(lists) - 1 + end_known),
                        pa.array(text_sums(logs, words.first) + end_log - n_tokens * scale), pa.array((text_sums(model, words.first) + end) / np.log(10)),
                        pa.ListArray.from_arrays(pa.array(lists), pa.array(hashes[rare].view(np.int64))),
                    ],
                    ["key", "n_tokens", "n_known", "word_score", "score", "rare"],
                )

    kind = docs.schema[key].dataType.simpleString()
    scored = stored(
        rows.select("key", "text")
        .mapInArrow(score, f"key {kind}, n_tokens long, n_known long, word_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(hashed, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more"), F.count("n").alias("known"))
    )
    return scored.join(rest, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), (F.col("word_score") + F.coalesce("more", F.lit(0.0))).alias("word_score"), "score",
    )
