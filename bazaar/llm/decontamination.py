"""Find benchmark passages in documents by greedy string tiling.

Runs of five words shared with a benchmark item, found by a running hash over the document, make a
candidate pair. Tiling then marks the longest matches first, never covering a word twice, so a passage
whose parts were put in another order, or that was lightly edited, is still covered. An item leaks into a
document if tiles cover at least ``threshold`` of its words.

A benchmark of moderate size is held by every task while the documents stream past; documents are then neither
shuffled nor joined. A larger one is joined with the documents on shared runs of words, and only pairs found so
are tiled. Both ways give the same result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.tokens import ALPHANUMERIC, LOWER, SpanHashes, Words, blocks, runs

#: Bits of the first, approximate test whether a run of words belongs to the benchmark.
_FILTER_BITS = 22


def _hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block of texts, and where each text's begin."""
    words = Words(data, offsets, ALPHANUMERIC)
    return SpanHashes(LOWER[data]).of(words.starts, words.ends), words.first


def _match(document: np.ndarray, d: int, item: np.ndarray, i: int) -> int:
    """Number of equal words from the two places on, compared in growing stretches."""
    n, step = 0, 16
    while True:
        ours, theirs = document[d + n : d + n + step], item[i + n : i + n + step]
        size = min(len(ours), len(theirs))
        apart = np.flatnonzero(ours[:size] != theirs[:size])
        if len(apart):
            return n + int(apart[0])
        n += size
        if size < step:
            return n
        step *= 4


def tiles(document: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two hashed word sequences: (document place, item place, words) per tile.

    Always takes the longest match of unmarked words, of at least ``shortest``; ties go to the
    earlier place in the document, then in the item.
    """
    if min(len(document), len(item)) < shortest:
        return []
    theirs = runs(item, shortest)
    # Places of each run in the item, by the word before them. A match that has the same word before it in both
    # texts lies within a longer one, and so never needs a look.
    places: dict[int, dict[int | None, list[int]]] = {}
    for i, h in enumerate(theirs.tolist()):
        places.setdefault(h, {}).setdefault(int(item[i - 1]) if i else None, []).append(i)
    ours = runs(document, shortest)
    at = np.flatnonzero(np.isin(ours, theirs))
    heap = []
    for d, h, before in zip(at.tolist(), ours[at].tolist(), document[at - 1].tolist()):
        for word, starts in places[h].items():
            if word != before or not d:
                heap += [(-_match(document, d, item, i), d, i) for i in starts]
    heapq.heapify(heap)
    free_doc, free_item = np.ones(len(document), bool), np.ones(len(item), bool)
    out: list[tuple[int, int, int]] = []
    while heap:
        n, d, i = heapq.heappop(heap)
        taken = np.flatnonzero(~(free_doc[d : d - n] & free_item[i : i - n]))
        if not len(taken):
            free_doc[d : d - n] = free_item[i : i - n] = False
            out.append((d, i, -n))
            if (np.diff(np.flatnonzero(~free_item), prepend=-1, append=len(item)) <= shortest).all():
                break  # no tile fits into the rest of the item
            continue
        bounds = np.concatenate(([-1], taken, [-n]))
        for k in np.flatnonzero(np.diff(bounds) > shortest).tolist():
            start = int(bounds[k]) + 1
            heapq.heappush(heap, (start - int(bounds[k + 1]), d + start, i + start))
    return out


class BenchmarkPart:
    """A bounded part of the benchmark, prepared for lookups."""

    def __init__(self, texts: pa.Array, seed: int):
        self.items: list[np.ndarray] = []
        for _, data, offsets in blocks(texts):
            hashes, first = _hashed(data, offsets)
            self.items += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        seeds = [runs(item, seed) for item in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        keys = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def owners(self, hashes: np.ndarray, first: np.ndarray, seed: int) -> set[tuple[int, int]]:
        """(text, item) pairs that share a run of ``seed`` words."""
        found = runs(hashes, seed)
        at = np.flatnonzero(self.filter[found >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.keys, found[at]), np.searchsorted(self.keys, found[at], "right")
        text = np.searchsorted(first, at, "right") - 1
        real = (high > low) & (at + seed <= first[text + 1])
        return {(t, int(o)) for t, a, b in zip(text[real].tolist(), low[real].tolist(), high[real].tolist()) for o in self.owner[a:b]}


def _parts(benchmark: DataFrame, key: str, text: str, part_bytes: int) -> list[pa.Table]:
    rows = benchmark.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // part_bytes) or 1
    part = F.pmod(F.xxhash64("key", "text"), F.lit(count))
    return [rows.filter(part == i).toArrow() for i in range(count)]


def leaks(
    text: Column, benchmark: DataFrame, item_key: str, item_text: str,
    threshold: float = 0.8, seed: int = 5, shortest: int = 3, part_bytes: int = 16 << 20,
) -> Column:
    """The benchmark items found in a text column, as an array of structs.

    Each has the item's key, ``coverage`` (the share of its words under tiles) and ``tiles`` with
    the places of each in words from 0. Words are runs of letters, digits and non-ASCII
    characters, A-Z in lower case. A null or empty text holds no item; items of fewer than
    ``seed`` words are too short to tell from chance and are never found; a benchmark without
    rows gives empty arrays. Items that repeat are reported each under its own key.
    """
    kind = benchmark.schema[item_key].dataType.simpleString()
    returned = f"array<struct<item:{kind},coverage:double,tiles:array<struct<document_word:int,item_word:int,words:int>>>>"

    def search(rows: pa.Table) -> Column:
        keys, texts = rows.column("key").to_pylist(), rows.column("text").combine_chunks()
        item_type = rows.schema.field("key").type
        held: list[BenchmarkPart] = []

        @F.arrow_udf(returned)
        def found(column: pa.Array) -> pa.Array:
            if not held:
                held.append(BenchmarkPart(texts, seed))
            part = held[0]
            out: list[list[dict]] = [[] for _ in range(len(column))]
            for row, data, offsets in blocks(column):
                hashes, first = _hashed(data, offsets)
                for i, o in sorted(part.owners(hashes, first, seed)):
                    laid = tiles(hashes[first[i] : first[i + 1]], part.items[o], shortest)
                    coverage = sum(n for _, _, n in laid) / len(part.items[o])
                    if coverage >= threshold:
                        out[row + i].append({"item": keys[o], "coverage": coverage, "tiles": [{"document_word": d, "item_word": w, "words": n} for d, w, n in laid]})
            tile = pa.struct([("document_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])
            return pa.array(out, pa.list_(pa.struct([("item", item_type), ("coverage", pa.float64()), ("tiles", pa.list_(tile))])))

        return found(text)

    return reduce(F.concat, [search(part) for part in _parts(benchmark, item_key, item_text, part_bytes)])


def _seeds(rows: DataFrame, seed: int) -> DataFrame:
    """``id`` and every run of ``seed`` words in the ``text`` of its row, as hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                hashes, first = _hashed(data, offsets)
                for i in range(len(first) - 1):
                    found = np.unique(runs(hashes[first[i] : first[i + 1]], seed))
                    if len(found):
                        ids = pa.repeat(batch.column("id")[row + i], len(found))
                        yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], ["id", "seed"])

    return rows.mapInArrow(find, "id string, seed long").distinct()


def _joined_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float, seed: int, shortest: int) -> DataFrame:
    """``id`` and ``leaks`` of the texts in ``docs`` (id, text) that hold items of ``benchmark`` (key, id, text)."""
    tile = "struct<document_word:int,item_word:int,words:int>"

    @F.arrow_udf(f"struct<coverage:double,tiles:array<{tile}>>")
    def laid(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        out = []
        for pair in zip(ours, theirs):
            document, item = (np.concatenate([_hashed(data, offsets)[0] for _, data, offsets in blocks(pa.array([x.as_py()]))]) for x in pair)
            found = tiles(document, item, shortest)
            out.append({"coverage": sum(n for _, _, n in found) / len(item), "tiles": [{"document_word": d, "item_word": i, "words": n} for d, i, n in found]})
        kind = pa.struct([("document_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])
        return pa.array(out, pa.struct([("coverage", pa.float64()), ("tiles", pa.list_(kind))]))

    items = benchmark.select(F.col("id").alias("item"), F.col("text").alias("item_text")).distinct()
    pairs = _seeds(docs, seed).join(_seeds(benchmark.select("id", "text"), seed).withColumnRenamed("id", "item"), "seed").select("id", "item").distinct()
    pairs = stored(pairs)
    texts = docs.join(pairs.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    covered = pairs.join(texts, "id").join(items, "item").select("id", "item", laid("text", "item_text").alias("laid")).filter(F.col("laid.coverage") >= threshold)
    named = covered.join(benchmark.select("key", F.col("id").alias("item")), "item")
    return named.groupBy("id").agg(F.collect_list(F.struct(F.col("key").alias("item"), "laid.coverage", "laid.tiles")).alias("leaks"))


def with_leaks(
    docs: DataFrame, text: str, benchmark: DataFrame, item_key: str, item_text: str, name: str = "leaks",
    threshold: float = 0.8, seed: int = 5, shortest: int = 3, held_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` with the benchmark items found in each text, in a column ``name`` as ``leaks`` gives them.

    A benchmark with over ``held_bytes`` of text is joined instead of held in memory. Rows, repeated ones
    included, and their columns stay as they are.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size <= held_bytes:
        return docs.withColumn(name, leaks(F.col(text), benchmark, item_key, item_text, threshold, seed, shortest))
    identity = lambda column: F.sha2(F.coalesce(F.col(column), F.lit("")).cast("binary"), 256)
    whole = lambda column: F.coalesce(F.col(column), F.lit("")).alias("text")
    found = _joined_leaks(
        docs.select(identity(text).alias("id"), whole(text)), benchmark.select(F.col(item_key).alias("key"), identity(item_text).alias("id"), whole(item_text)),
        threshold, seed, shortest,
    )
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), identity(text).alias("id"))
    return rows.join(found, "id", "left").select("row.*", F.coalesce("leaks", F.array().cast(found.schema["leaks"].dataType)).alias(name))
