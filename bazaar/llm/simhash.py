"""Near-duplicate detection on 64-bit SimHash fingerprints.

Fingerprints within ``max_distance`` bits link their documents. Fingerprints are cut into
``max_distance + 2`` blocks, so two linked ones agree on at least two whole blocks: joining on every
pair of blocks finds all links while each bucket stays narrow. Copies share one fingerprint and enter
the join once.

A bucket can still hold many different fingerprints, as slightly edited copies do. Emitting its pairs
would grow with the square of the group, so a bucket is dealt out again by its remaining bits with up
to ``max_distance // 2`` of them flipped: two fingerprints of a bucket are within the distance exactly
if two such variants meet. Each meeting place links its members to one of them, after checking the
Hamming distance, which keeps every component whole with a number of links that follows the input.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.components import connected_components
from bazaar.llm.storage import stored
from bazaar.llm.tokens import blocks


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The SimHash of a word sequence: bits set in over half of its shingles' XXH64 hashes."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle, len(words)) - 1 :] - 1
    starts = np.concatenate(([0], ends))[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last))
    total = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 15):
        total += np.unpackbits(hashes[part : part + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text column, as a long holding the 64 bits.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle is hashed as one sequence; a null text or one without words gives 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        for row, data, offsets in blocks(texts):
            raw = data.tobytes().lower()
            for i in range(len(offsets) - 1):
                out[row + i] = fingerprint(raw[offsets[i] : offsets[i + 1]].split(), shingle)
        return pa.array(out.view(np.int64))

    return fingerprints(text)


def links(fingerprints: DataFrame, max_distance: int = 2, narrow: int = 64) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``fingerprints`` has one distinct ``fingerprint`` per row. A bucket of up to ``narrow``
    fingerprints gives every close pair in it, a wider one the links described above; either way
    the same fingerprints end up connected.
    """
    count = max_distance + 2
    edges = [64 * i // count for i in range(count + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in pair) for pair in combinations(range(count), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    print_ = F.col("fingerprint")
    keys = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), print_.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])).alias("bucket"),
    )
    shared = keys.join(keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "bucket")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (
        shared.filter(F.col("size") <= narrow)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select(F.explode("members").alias("a"), "members")
        .select("a", F.explode("members").alias("b"))
        .filter((F.col("a") > F.col("b")) & (apart <= max_distance))
    )
    reach = max_distance // 2
    flips = [sum(1 << bit for bit in bits) for n in range(reach + 1) for bits in combinations(range(64), n)]
    flips = [f - (1 << 64) if f >> 63 else f for f in flips]
    outside = F.element_at(F.array(*[F.lit(~m) for m in signed]), F.col("bucket.blocks") + 1)
    variants = F.transform(
        F.filter(F.array(*[F.lit(f) for f in flips]), lambda f: f.bitwiseAND(outside) == f),
        lambda f: F.col("fingerprint").bitwiseXOR(f),
    )
    met = shared.filter(F.col("size") > narrow).select("fingerprint", "bucket.blocks", F.explode(variants).alias("place"))
    hung = (
        met.join(met.groupBy("blocks", "place").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1"), ["blocks", "place"])
        .select(F.col("fingerprint").alias("a"), "b")
        .filter((F.col("a") != F.col("b")) & (apart <= 2 * reach))
    )
    return pairs.unionByName(hung)


def near_duplicate_groups(docs: DataFrame, key: str, text: str, max_distance: int = 2, shingle: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` of every row of ``docs``.

    ``component`` is the smallest key among all documents that links of at most
    ``max_distance`` differing bits reach, the document itself included. Repeated rows are kept
    and share a component; a component whose keys are all null has a null component. An empty
    table gives an empty result. ``max_distance`` must be even: only then do two variants meet
    exactly when their fingerprints are close.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    prints = stored(docs.select(F.col(key).alias("key"), simhash(F.col(text), shingle).alias("fingerprint")))
    smallest = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("smallest")))
    linked = connected_components(links(smallest.select("fingerprint"), max_distance), "a", "b")
    members = smallest.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("group")
    )
    groups = members.groupBy("group").agg(F.min("smallest").alias("component"))
    places = members.join(groups, "group").select("fingerprint", "component")
    return prints.join(places, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, key: str, text: str, max_distance: int = 2, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest key.

    A key that stands on several texts is told apart by the text, and of exactly repeated rows
    one stays. Columns and their order are unchanged.
    """
    named = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash"), F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    prints = stored(
        docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash"), simhash(F.col(text), shingle).alias("fingerprint"))
    )
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("key").isNull(), "key", "hash")).alias("first")))
    linked = connected_components(links(firsts.select("fingerprint"), max_distance), "a", "b")
    kept = (
        firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .groupBy(F.coalesce("component", "fingerprint"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.key").alias("kept_key"), F.col("first.hash").alias("kept_hash"))
    )
    return (
        named.join(kept, F.col("key").eqNullSafe(F.col("kept_key")) & (F.col("hash") == F.col("kept_hash")), "left_semi")
        .dropDuplicates(["key", "hash"])
        .select("row.*")
    )
