"""Near duplicates by the similarity of their shingle sets, found with SetSketch registers.

A text's set holds its distinct runs of a few words. Register ``i`` of its sketch keeps, on an exponential
scale, the smallest of the exponential variates that hash ``i`` gives the set's members. Registers of a union
are the larger of each pair, and two sets agree on a register about as often as their members do.

1. Sets that agree on all registers of one of many bands belong to one family.
2. Within a family the registers of two sets, compared jointly, give the likelihood of each similarity; a pair
   whose likeliest value lies well below the threshold is ruled out.
3. The rest is verified on the full sets. Families are cut into parts of bounded size that meet in pairs, and
   each meeting returns only as many links as it takes to connect its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.components import connected_components
from bazaar.llm.storage import stored
from bazaar.llm.tokens import blocks, ragged

REGISTERS = 128
#: Ratio of neighbouring steps of the registers' scale, the rate of the variates, and the highest value.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: How many times all registers are dealt into bands, and the share of similar pairs that may agree on no band.
DEALS, MISSED = 2, 1e-8
#: Text that one part of a family holds, in bytes.
PART_BYTES = 4 << 20

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 64, REGISTERS, np.uint64)
_DEALT = [_random.permutation(REGISTERS) for _ in range(DEALS)]


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted; fewer words form one run, none an empty set."""
    if not words:
        return np.zeros(0, np.uint64)
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    stops = ends[min(size, len(words)) - 1 :] - 1
    starts = np.concatenate(([0], ends))[: len(stops)]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(text[a:b]) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, len(stops)))


def sketch(members: np.ndarray) -> np.ndarray:
    """Registers of a set of hashes."""
    highest = np.zeros(REGISTERS, np.uint64)
    for part in range(0, len(members), 4096):
        np.maximum(highest, (members[part : part + 4096, None] * _FACTORS + _SHIFTS).max(0), out=highest)
    smallest = -np.log1p(-((~highest).astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in blocks(texts):
        raw = data.tobytes().lower()
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield shingle_set(raw[a:b].split(), size)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``key``, ``n`` (members of the set), ``digest`` of the set and ``registers`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, registers = [], [], []
            for members in _sets(batch.column("text"), size):
                n.append(len(members))
                digests.append(xxhash.xxh3_128_digest(members.tobytes()))
                registers.append(sketch(members).tobytes() if len(members) else None)
            columns = [batch.column("key"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "digest", "registers"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n long, digest binary, registers binary")


def bands(similarity: float) -> np.ndarray:
    """Registers of each band, a row per band: the longest bands that still miss almost no similar pair."""
    fits = [n for n in range(1, 33) if (1 - similarity**n) ** (REGISTERS // n * DEALS) <= MISSED]
    length = max(fits, default=1)
    return np.concatenate([dealt[: REGISTERS // length * length].reshape(-1, length) for dealt in _DEALT])


def _band_keys(similarity: float) -> Callable[[str], Column]:
    """Gives a sketch a key for each of its bands: equal when the band and all its registers are."""
    chosen = bands(similarity)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def keys_of(registers: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(-1, REGISTERS)
        keys = np.zeros((len(values), len(chosen)), np.uint64) + np.arange(1, len(chosen) + 1, dtype=np.uint64)
        for column in chosen.T:
            keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + values[:, column]
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(chosen)), pa.array(keys.ravel().view(np.int64)))

    return keys_of


def families(sets: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``family`` of the sets that agree with another one on a whole band, directly or over others."""
    banded = sets.select("node", F.explode(_band_keys(similarity)("registers")).alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first != last")
    return connected_components(banded.join(shared.select("band", "first"), "band").select("node", "first"), "node", "first").select(
        "node", F.col("component").alias("family")
    )


def likely(own: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the ``others`` have their likeliest similarity with ``own`` at ``similarity`` or above.

    The likelihood of the counts of larger, smaller and equal registers, given both set sizes, has a single
    peak; the peak lies at or above a value exactly if the slope there is not negative. ``similarity`` must
    be under the ratio of the sizes.
    """
    equal = (others == own).sum(1)
    more = (others < own).sum(1)
    less = REGISTERS - equal - more
    share, rest = n / (n + sizes), sizes / (n + sizes)
    step = (BASE - 1) / BASE
    above, below = share - rest * similarity, rest - share * similarity
    p_more, p_less = -np.log1p(-above * step) / np.log(BASE), -np.log1p(-below * step) / np.log(BASE)
    d_more, d_less = rest * step / (1 - above * step) / np.log(BASE), share * step / (1 - below * step) / np.log(BASE)
    return equal * (d_more + d_less) / (1 - p_more - p_less) >= more * d_more / p_more + less * d_less / p_less


def connect(sets: list[np.ndarray], registers: np.ndarray, side: np.ndarray, similarity: Fraction) -> Iterator[tuple[int, int]]:
    """Links between similar sets that connect all those which similar pairs connect.

    Where ``side`` tells two sides apart, only pairs across them count. Pairs that are connected already
    are not looked at again.
    """
    lengths = np.array([len(s) for s in sets])
    order = np.argsort(lengths, kind="stable")
    order = order[np.searchsorted(lengths[order], 1) :]
    lengths, registers, side = lengths[order], registers[order], side[order]
    if len(order) < 2:
        return
    codes, known = pd.factorize(np.concatenate([sets[i] for i in order]))
    starts = np.cumsum(lengths) - lengths
    label, held = np.arange(len(order)), np.zeros(len(known), bool)
    across = side.min() != side.max()
    doubt = 5 * np.sqrt(float(similarity * (1 - similarity)) / REGISTERS)
    lowest = max(float(similarity) - doubt, 0.01)
    for i in range(len(order) - 1):
        stop = np.searchsorted(lengths, lengths[i] * similarity.denominator // similarity.numerator, "right")
        near = np.arange(i + 1, stop)
        near = near[(label[near] != label[i]) & ((side[near] != side[i]) | (not across))]
        near = near[likely(registers[i], lengths[i], registers[near], lengths[near], lowest)]
        if not len(near):
            continue
        own = codes[starts[i] : starts[i] + lengths[i]]
        held[own] = True
        common = np.add.reduceat(held[codes[ragged(starts[near], lengths[near])]], np.cumsum(lengths[near]) - lengths[near], dtype=np.int64)
        held[own] = False
        for j in near[common * similarity.denominator >= (lengths[i] + lengths[near] - common) * similarity.numerator]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                yield int(order[i]), int(order[j])


def similar_links(docs: DataFrame, members: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Links (a, b) between the sets of each family; ``members`` has ``node``, ``family`` and ``registers``."""
    found = docs.join(members, docs["key"] == members["node"]).select("node", "family", "registers", "text")
    parts = found.groupBy("family").agg(F.ceil(F.sum(F.octet_length("text")) / PART_BYTES).cast("int").alias("parts"))
    placed = found.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "registers", "text"
    )

    def link(group: pa.Table) -> pa.Table:
        nodes, texts = group.column("node").combine_chunks(), group.column("text").combine_chunks()
        registers = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        pairs = list(connect(list(_sets(texts, size)), registers, group.column("part").to_numpy(), similarity))
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes.take(pa.array(a)), "b": nodes.take(pa.array(b))})

    kind = members.schema["node"].dataType.simpleString()
    return meeting.groupBy("family", "low", "high").applyInArrow(link, f"a {kind}, b {kind}")


def similar_groups(docs: DataFrame, key: str, text: str, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` of every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two texts are linked if their
    sets have at least ``similarity`` of their union in common; ``component`` is the smallest key that links
    reach, the row's own included. A null text, or one without words, has an empty set and no links. Rows with
    the same set share a component. Keys should be unique: rows with the same key count as one document with
    several texts. A row with a null key takes no part and has a null component. An empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    prints = stored(_sketches(rows, shingle))
    sets = stored(prints.filter("n > 0 AND key IS NOT NULL").groupBy("digest", "registers").agg(F.min("key").alias("node")))
    related = families(sets.select("node", "registers"), similarity).join(sets.select("node", "registers"), "node")
    linked = connected_components(similar_links(rows, related, shingle, Fraction(str(similarity))), "a", "b")
    places = sets.select("digest", "node").join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return prints.join(places, "digest", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component")
    )
