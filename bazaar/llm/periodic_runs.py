"""Passages that repeat themselves: runs of words with a period, found and collapsed in whole texts.

A run is a longest stretch of words in which words one period apart are equal, the period being the smallest
possible. It must hold its period several times, so each of its words occurs that often in it.

1. Words that occur too rarely within their segment cannot belong to a run and split it; this repeats within the
   pieces until none changes. Of ordinary text almost nothing is left.
2. The surviving segments are scanned for lags. A stretch of ``size`` words that recurs first after ``lag``
   words, with ``lag`` at most ``size``, has that lag as its smallest period, and neighbouring stretches with the
   same lag make up one run. Doubling ``size`` covers every period in a number of passes that grows with the
   logarithm of the longest segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.llm.tokens import NON_SPACE, blocks

#: Passes over a block's words that splitting may cost. Texts built to lose a piece at a time would take more;
#: scanning them earlier finds the same runs.
_SPLITTING_PASSES = 64


def _surviving(codes: np.ndarray, texts: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, segment) of the words that may belong to a run; segments are unbroken stretches of one text."""
    done: list[np.ndarray] = []
    place, segment, work = np.arange(len(codes)), texts, 0
    while len(place):
        work += len(place)
        own, _ = pd.factorize(segment * (codes.max() + 1) + codes[place])
        frequent = np.bincount(own)[own] >= times
        opens = np.ones(len(place), bool)
        opens[1:] = (segment[1:] != segment[:-1]) | ~frequent[1:] | ~frequent[:-1]
        piece = np.cumsum(opens) - 1
        long = frequent & (np.bincount(piece) >= least)[piece]
        # A segment that came through whole is stable; the pieces of the others are counted again.
        _, parent = np.unique(segment, return_inverse=True)
        stable = (np.bincount(parent, ~long) == 0)[parent]
        stable &= (np.bincount(parent, opens) == 1)[parent]
        done.append(place[stable])
        place, segment = place[long & ~stable], piece[long & ~stable]
        if work > _SPLITTING_PASSES * len(codes):
            done.append(place)
            break
    place = np.sort(np.concatenate(done)) if done else np.zeros(0, np.int64)
    opens = np.ones(len(place), bool)
    opens[1:] = (np.diff(place) > 1) | (texts[place[1:]] != texts[place[:-1]])
    return place, np.cumsum(opens) - 1


def find_runs(codes: np.ndarray, texts: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run, by start, then period; starts count all words.

    ``codes`` are equal for equal words, ``texts`` rises by text. A run has at least ``least`` words and holds its
    period at least ``times`` times (3 or more).
    """
    place, segment = _surviving(codes, texts, least, times)
    found = [np.zeros((0, 3), np.int64)]
    if len(place):
        stops = np.searchsorted(segment, np.arange(segment[-1] + 1), "right")[segment]
        longest = int(np.bincount(segment).max())
        at, (rank, _), size = np.arange(len(place)), pd.factorize(codes[place]), 1
        while len(at) and size // 2 * times < longest:
            # ``rank`` tells the stretches of ``size`` words apart that start at the positions ``at``.
            order = np.argsort(rank, kind="stable")
            follows = (rank[order[1:]] == rank[order[:-1]]) & (segment[at[order[1:]]] == segment[at[order[:-1]]])
            lag = np.zeros(len(at), np.int64)
            lag[order[:-1][follows]] = (at[order[1:]] - at[order[:-1]])[follows]
            lag[(lag * 2 <= size) | (lag > size)] = 0
            hits = np.flatnonzero(lag)
            if len(hits):
                fresh = np.ones(len(hits), bool)
                fresh[1:] = (np.diff(at[hits]) > 1) | (np.diff(lag[hits]) != 0) | (np.diff(segment[at[hits]]) != 0)
                first = np.flatnonzero(fresh)
                last = np.append(first[1:], len(hits)) - 1
                period = lag[hits[first]]
                length = at[hits[last]] - at[hits[first]] + size + period
                whole = length >= np.maximum(least, times * period)
                found.append(np.column_stack((place[at[hits[first]]], length, period))[whole])
            # Stretches twice as long: two that follow each other, within the segment.
            ranks = np.full(len(place) + 1, -1)
            ranks[at] = rank
            inside = at[at + 2 * size <= stops[at]]
            rank, _ = pd.factorize(ranks[inside] * (len(place) + 1) + ranks[inside + size])
            at, size = inside, 2 * size
    runs = np.concatenate(found)
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _collapsed(texts: pa.Array, least: int, times: int) -> Iterator[pa.StructArray]:
    # A space after each text ends its last word.
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), none, space)
    for _, data, offsets in blocks(closed):
        inside = NON_SPACE[data]
        after = np.zeros(len(data), bool)
        after[1:] = inside[:-1]
        first = np.searchsorted(np.flatnonzero(after & ~inside), offsets)
        packed = np.where(inside, data, 0x20).astype(np.uint8)[inside | after]  # every word and one space
        bounds = np.concatenate(([0], np.flatnonzero(packed == 0x20) + 1))
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        start, length, period = find_runs(codes, np.repeat(np.arange(len(first) - 1), np.diff(first)), least, times)

        depth = np.zeros(len(codes) + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        kept = np.cumsum(depth)[:-1] == 0
        before = np.concatenate(([0], np.cumsum(kept)))[first]
        full = before[1:] > before[:-1]
        stays = np.repeat(kept, np.diff(bounds))
        stays[bounds[np.flatnonzero(kept)[before[1:][full] - 1] + 1] - 1] = False  # no space after a text's last word
        ends = np.concatenate(([0], np.cumsum(stays)))[bounds[first]]
        collapsed = pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(packed[stays])])

        text = np.searchsorted(first, start, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first).astype(np.int32)), runs)
        yield pa.StructArray.from_arrays([lists, collapsed.cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column, least: int = 24, times: int = 3) -> Column:
    """Runs in a text and the text with each run cut down to its first period.

    Words are runs of anything but ASCII white space; the result's ``runs`` holds (start, length, period) in
    words, from 0, by start, then period, and ``collapsed`` the kept words with one space between them. A run has
    at least ``least`` words and its period ``times`` times (3 or more). A word goes if any run holds it after its first
    period. A null text counts as empty: no runs and an empty ``collapsed``.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.string())])
        return pa.concat_arrays([pa.array([], kind), *_collapsed(texts, least, times)])

    return found(text)
