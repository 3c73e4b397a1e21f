"""Language of each word and document from a linear-chain conditional random field.

A word's potentials come from hashed features: the word itself, its beginnings and endings, and its
byte trigrams. Learned transitions tie neighbouring words together, so a word that several languages
share takes the language around it while a real change of language in mid-text still shows.
Forward-backward gives every word's label probabilities; a document is in the language that most of
its words are in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.chains import expectations, marginals
from bazaar.llm.sampling import different_texts_of_each
from bazaar.llm.tokens import ALPHANUMERIC, LOWER, SpanHashes, Words, blocks, distinct, ragged, text_sums

BUCKET_BITS = 18
UNKNOWN = "und"


def _features(hashes: SpanHashes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every feature of the given words."""
    everyone = np.arange(len(starts))
    length = ends - starts
    owners, keys = [everyone], [hashes.of(starts, ends)]
    for kind, n in enumerate((1, 2, 3, 4), start=1):
        long = np.flatnonzero(length > n)
        owners += [long, long]
        keys += [hashes.of(starts[long], starts[long] + n) + np.uint64(kind << 32), hashes.of(ends[long] - n, ends[long]) + np.uint64(kind << 40)]
    grams = np.maximum(length - 2, 0)
    at = ragged(starts, grams)
    owners.append(np.repeat(everyone, grams))
    keys.append(hashes.of(at, at + 3))
    owner = np.concatenate(owners)
    bucket = ((np.concatenate(keys) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return owner, bucket


def _potentials(owner: np.ndarray, bucket: np.ndarray, weights: np.ndarray, words: int) -> np.ndarray:
    """Label potentials of each word, the largest being 1."""
    scores = np.stack([np.bincount(owner, column[bucket], words) for column in np.ascontiguousarray(weights.T)], axis=1)
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


class LanguageModel:
    """Languages, the weight of each feature for each of them, and the learned transitions."""

    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray):
        self.languages, self.weights, self.transitions = languages, weights, transitions
        self.seen: tuple[np.ndarray, np.ndarray] | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "seen": None}

    def potentials(self, hashes: SpanHashes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Label potentials of distinct words; the latest word in each of 2**19 places is remembered."""
        if self.seen is None:
            self.seen = np.zeros(1 << 19, np.uint64), np.zeros((1 << 19, len(self.languages)))
        words, known = self.seen
        key = hashes.of(starts, ends)
        place = (key >> np.uint64(45)).astype(np.int64)
        out = known[place]
        new = np.flatnonzero(words[place] != key)
        if len(new):
            out[new] = _potentials(*_features(hashes, starts[new], ends[new]), self.weights, len(new))
            words[place[new]], known[place[new]] = 0, out[new]
            words[place[new]] = key[new]
            clash = new[(known[place[new]] != out[new]).any(axis=1)]
            words[place[clash]] = 0
        return out

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
        """The words of a block and the label probabilities of each."""
        words = Words(data, offsets, ALPHANUMERIC)
        if not len(words):
            return words, np.zeros((0, len(self.languages)))
        hashes = SpanHashes(LOWER[data])
        codes, first = distinct(hashes.of(words.starts, words.ends))
        emissions = self.potentials(hashes, words.starts[first], words.ends[first])[codes]
        even = np.full(len(self.languages), 1 / len(self.languages))
        return words, marginals(emissions, words.first, self.transitions, even)


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str], rounds: int = 25, slip: float = 0.1) -> LanguageModel:
    """A model from texts and the place of each one's language in ``languages``.

    Word weights and transitions are learned together, by the gradient of one likelihood: that of the texts'
    languages when each word shows its own language, or with probability ``slip`` another. So a passage in a second
    language can keep its own label, and the transitions learn how rarely languages change. Expected counts come from
    forward-backward over whole texts; each language weighs the same.
    """
    n = len(languages)
    weights = np.zeros((1 << BUCKET_BITS, n), np.float32)
    (_, data, offsets), = blocks(texts, size=1 << 40)
    words = Words(data, offsets, ALPHANUMERIC)
    if not len(words):
        return LanguageModel(languages, weights, np.full((n, n), 1 / n))
    hashes = SpanHashes(LOWER[data])
    codes, first = distinct(hashes.of(words.starts, words.ends))
    owner, bucket = _features(hashes, words.starts[first], words.ends[first])
    used, column = np.unique(bucket, return_inverse=True)
    truth = labels[words.text]
    share = len(first) / np.bincount(truth, minlength=n).clip(1)[truth]
    shown = np.full((n, n), slip / max(n - 1, 1))
    np.fill_diagonal(shown, 1 - slip)
    shown = shown[truth]
    even = np.full(n, 1 / n)

    theta = np.zeros((len(used) + n, n))  # the last rows are the transitions
    squares = np.full_like(theta, 1e-8)
    for _ in range(rounds):
        emissions, transitions = _potentials(owner, column, theta[:-n], len(first))[codes], np.exp(theta[-n:])
        free, steps = expectations(emissions, words.first, transitions, even, share)
        held, held_steps = expectations(emissions * shown, words.first, transitions, even, share)
        slope = np.stack([np.bincount(codes, share * x, len(first)) for x in (free - held).T], axis=1)[owner]
        gradient = np.concatenate([np.stack([np.bincount(column, x, len(used)) for x in slope.T], axis=1), steps - held_steps])
        gradient += 1e-2 * theta
        squares += gradient**2
        theta -= 0.3 * gradient / np.sqrt(squares)
    weights[used] = theta[:-n]
    return LanguageModel(languages, weights, np.exp(theta[-n:]))


def train(docs: DataFrame, text: str, language: str, per_language: int = 200, most_bytes: int = 1 << 24) -> LanguageModel:
    """Fit a model on documents whose language is known.

    At most ``per_language`` different texts of each language take part, chosen by their hash, and no more once
    they hold ``most_bytes`` together; rows with a null text or language are left out.
    """
    known = docs.select(F.col(text).alias("text"), F.col(language).alias("lang"))
    texts, names = different_texts_of_each(known, "text", "lang", per_language, most_bytes)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros((0, 0)))
    return fit(texts, np.searchsorted(languages, names), languages)


def language(text: Column, model: LanguageModel) -> Column:
    """The language of a text column, as a struct.

    ``language`` is the model's language with the greatest share of the words' probabilities,
    ``score`` that share, and ``parts`` the runs of words in one language (first word from 0,
    number of words). A null text or one without a letter has language ``und``, score 0 and no
    parts, as has every text under a model without languages.
    """

    @F.arrow_udf("struct<language:string,score:double,parts:array<struct<language:string,first_word:int,words:int>>>")
    def label(texts: pa.Array) -> pa.Array:
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        nothing = len(model.languages)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, score = np.full(len(texts), nothing), np.zeros(len(texts))
        runs, sizes = [], np.zeros(len(texts), np.int64)
        for row, data, offsets in blocks(texts):
            if not nothing:
                break
            words, p = model.words(data, offsets)
            share = text_sums(p, words.first) / words.counts.clip(1)[:, None]
            here = slice(row, row + len(share))
            known = lettered[here] & (words.counts > 0)
            best[here] = np.where(known, share.argmax(axis=1), nothing)
            score[here] = np.where(known, share.max(axis=1).clip(0, 1), 0)
            found, owner = p.argmax(axis=1), words.text
            keep = known[owner]
            opens = np.flatnonzero(keep & ((np.diff(found, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)))
            ends = np.minimum(np.append(opens[1:], len(words)), words.first[owner[opens] + 1])
            sizes[here] = np.bincount(owner[opens], minlength=len(share))
            runs.append(np.stack([found[opens], opens - words.first[owner[opens]], ends - opens]))
        flat = np.concatenate([np.zeros((3, 0), np.int64), *runs], axis=1)
        part = pa.StructArray.from_arrays([names.take(pa.array(flat[0])), pa.array(flat[1], pa.int32()), pa.array(flat[2], pa.int32())], ["language", "first_word", "words"])
        parts = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), part)
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score), parts], ["language", "score", "parts"])

    return label(text)
