"""Pack tokenised documents into fixed-length training sequences by minimum bin slack.

Only the number of pieces of each length decides how full sequences can get, and there are at most
``capacity`` lengths however many documents there are. The fullest combination of available lengths is
found by subset-sum dynamic programming over a bitset, used as often as the counts allow, and taken
away, until nothing is left. Spark tokenises, counts, numbers the pieces of each length and looks up
the place of each.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.llm.storage import stored
from bazaar.llm.tokens import LOWER, NON_SPACE, SpanHashes, Words, blocks, byte_class, distinct, ragged

_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
_DIGIT = byte_class((0x30, 0x39))
#: Bytes whose treatment by the tokenizer depends on their neighbours or on Unicode rules.
_CONTEXTUAL = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x27, 0x27), (0x3C, 0x3C), (0x7F, 0xFF))
#: Smaller blocks than usual: next to its known words, a worker has less room for a block's arrays.
_BLOCK_BYTES = 1 << 18


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that treats words apart from each other.

    Texts repeat their words, so each distinct word is encoded once and its ids are copied to all
    its places. Plain ASCII words fall into runs of letters, single digits and runs of other signs,
    as the tokenizer splits them, which leaves even fewer distinct ones. Words holding anything else
    go to the tokenizer as they are.

    Up to ``remember`` words stay known from block to block. A Python worker keeps them for as long as it
    lives, so they are held in sorted arrays, which take a fraction of a dictionary's memory.
    """

    def __init__(self, path: str, remember: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remember = remember
        self.hashes = np.array([(1 << 64) - 1], np.uint64)  # sorted; the last one only ends the search
        self.places = np.array([-1], np.int32)
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _encode(self, units: list[str], plain: np.ndarray) -> list[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        hard = iter(self.tokenizer.encode_batch_fast([u for u, p in zip(units, plain) if not p], add_special_tokens=False))
        return [[t.id for t in tokenize(u)] if p else next(hard).ids for u, p in zip(units, plain)]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block's texts, and the number of ids before each text."""
        words = Words(data, offsets, NON_SPACE)
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        held = np.concatenate(([0], np.cumsum(_CONTEXTUAL[data])))
        hard = held[words.ends] > held[words.starts]
        marks = np.zeros(len(data) + 1, np.int8)
        marks[words.starts[hard]] += 1
        marks[words.ends[hard]] -= 1
        in_hard = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
        kind = np.where(in_hard, 3, _LETTER[data] + 2 * _DIGIT[data].astype(np.int8))
        opens = np.zeros(len(data), bool)
        opens[1:] = ~in_hard[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == 2))
        opens &= NON_SPACE[data]
        opens[words.starts] = True
        starts = np.flatnonzero(opens)
        closes = np.searchsorted(words.starts, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), words.ends[closes])
        seen = np.where(in_hard, data, LOWER[data])
        hashes = SpanHashes(seen).of(starts, ends)
        codes, first = distinct(hashes)
        keys = hashes[first]
        slots = np.searchsorted(self.hashes, keys)
        at = np.where(self.hashes[slots] == keys, self.places[slots], -1)
        new = np.flatnonzero(at < 0)
        ids, known = self.ids, self.starts
        if len(new):
            raw = seen.tobytes()
            places = first[new]
            encoded = self._encode([raw[a:b].decode() for a, b in zip(starts[places].tolist(), ends[places].tolist())], ~in_hard[starts[places]])
            at[new] = np.arange(len(known) - 1, len(known) - 1 + len(new))
            ids = np.concatenate([ids, np.fromiter((i for e in encoded for i in e), np.uint32)])
            known = np.concatenate([known, known[-1] + np.cumsum([len(e) for e in encoded])])
            if len(known) - 1 <= self.remember:
                self.ids, self.starts = ids, known
                new = new[np.argsort(keys[new])]
                self.hashes = np.insert(self.hashes, slots[new], keys[new])
                self.places = np.insert(self.places, slots[new], at[new])
        places = at[codes]
        lengths = np.diff(known)[places]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return ids[ragged(known[places], lengths)], before[np.searchsorted(starts, offsets)]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


PIECES = "key {key}, piece int, start long, length long, ids_crc32 long, task int, nth long"


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The documents' pieces: runs of at most ``capacity`` token ids, closed by ``end_id``.

    Only a document of more ids than that is cut, its last piece being the rest. ``ids_crc32`` is
    the checksum of the piece's ids as little-endian 32-bit numbers. ``task`` and ``nth`` number
    the pieces of each length within a task.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = _tokenizer(tokenizer), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text"), _BLOCK_BYTES):
                ids, before = encode(data, offsets)
                ids = np.insert(ids, before[1:], end_id)
                bounds = before + np.arange(len(before))
                totals = np.diff(bounds)
                pieces = -(-totals // capacity)
                owner = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(totals[owner] - start, capacity)
                raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                begin = (bounds[owner] + start) * 4
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + length * 4).tolist())]
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(owner + row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                        pa.array(sums, pa.int64()), pa.array(np.full(len(owner), task, np.int32)), pa.array(nth),
                    ],
                    ["key", "piece", "start", "length", "ids_crc32", "task", "nth"],
                )

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, PIECES.format(key=kind))


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, with their multiplicity, that fill one sequence best: the largest available and
    then the combination of the others with the least slack."""
    largest = max(counts)
    room = capacity - largest
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = counts[length] - (length == largest), 1
        left = min(left, room // length)
        while left > 0:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left -= times
            times *= 2
        if reached >> room:
            break
    use, fill = {largest: 1}, reached.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> fill & 1:
            use[length] = use.get(length, 0) + times
            fill -= length * times
    return use


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(sequences, lengths in each) for all pieces; ``counts`` gives the pieces of each length."""
    counts = {length: n for length, n in counts.items() if n}
    out = []
    while counts:
        use = fullest(counts, capacity)
        times = min(counts[length] // n for length, n in use.items())
        out.append((times, use))
        for length, n in use.items():
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
    return out


def _lookup(plans: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, pieces of it in a sequence, first sequence, offset), sorted."""
    rows, ranks, sequence = [], {}, 0
    for times, use in plans:
        offset = 0
        for length, n in use.items():
            rows.append((length, ranks.get(length, 0), n, sequence, offset))
            ranks[length] = ranks.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Place every document's token ids in as few sequences of ``capacity`` ids as it can.

    Columns: the key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, the piece's place in its sequence. Pieces of a sequence follow each other without
    gaps. A null or empty text is one piece holding only ``end_id``; repeated rows are packed as
    often as they stand; an empty table gives no pieces.
    """
    pieces = stored(token_pieces(docs, key, text, tokenizer, end_id, capacity))
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = _lookup(plan(totals, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        order = np.lexsort((rank, length))
        out = np.empty((2, len(length)), np.int64)
        cuts = np.flatnonzero(np.diff(length[order])) + 1
        for part in np.split(order, cuts):
            if len(part):
                low, high = np.searchsorted(table[:, 0], [length[part[0]], length[part[0]] + 1])
                rows = table[low:high][np.searchsorted(table[low:high, 1], rank[part], "right") - 1]
                nth = rank[part] - rows[:, 1]
                out[0, part] = rows[:, 3] + nth // rows[:, 2]
                out[1, part] = rows[:, 4] + nth % rows[:, 2] * rows[:, 0]
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["sequence_id", "offset"])

    placed = pieces.join(offsets, ["task", "length"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
