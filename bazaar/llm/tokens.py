"""Words of a column of texts as byte spans with rolling hashes, computed for many texts at once.

An Arrow string column already holds all its texts in one byte buffer. ``blocks`` walks over that
buffer in pieces of bounded size (a text is never split), and ``Words`` finds the words of a block
and their 64-bit hashes with a few passes of numpy over the bytes, without a Python object per
word. Prefix sums make the hash of any byte span a constant-time lookup, so affixes, n-grams and
vocabulary pieces cost no more than whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
#: Modulus and base of the two halves of a span's hash. Modulo a power of two, some words of two letters collide.
_PRIMES = ((4294967291, 2654435769), (4294967279, 1640531527))
_powers_of: dict[tuple[int, int], np.ndarray] = {}

#: Maps the bytes A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 byte values: those within the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the six ASCII white-space characters.
NON_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets of its texts) for consecutive rows of about ``size`` bytes.

    A null text counts as empty. A text longer than ``size`` is a block of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def _powers(n: int, prime: int, base: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, or more, modulo ``prime``; each doubling takes one product."""
    found = _powers_of.setdefault((prime, base), np.ones(1, np.uint32))
    while len(found) < n:
        more = found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)
        found = np.concatenate((found, more.astype(np.uint32)))
    _powers_of[prime, base] = found
    return found


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread a rolling hash over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class SpanHashes:
    """Hashes of any byte span of a block: equal spans have equal hashes."""

    def __init__(self, data: np.ndarray):
        self.sums = []
        for prime, base in _PRIMES:
            sums = np.zeros(len(data) + 1, np.uint64)
            terms = sums[1:]  # filled in place, as blocks can be large
            terms[:] = data
            terms += np.uint64(1)
            terms *= _powers(len(data), prime, base)[: len(data)]
            terms %= np.uint64(prime)
            np.cumsum(terms, out=terms)  # no sum of 32-bit numbers over one block reaches 64 bits
            self.sums.append(sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        halves = []
        for sums, (prime, base) in zip(self.sums, _PRIMES):
            back = _powers(len(sums), prime, pow(base, -1, prime))
            halves.append((sums[ends] - sums[starts]) % np.uint64(prime) * back[starts] % np.uint64(prime))
        return mix((halves[0] << np.uint64(32)) | halves[1])


class Words:
    """The words of a block: byte spans ``starts`` to ``ends``, in order of text and place.

    Words are the longest runs of bytes that ``inside`` accepts; they never cross two texts.
    ``first[i]`` is the number of words before text ``i``, so its words are
    ``first[i]:first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
        accepted = np.zeros(len(data) + 2, bool)
        accepted[1:-1] = inside[data]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        opens = accepted[1:-1] & ~accepted[:-2]
        opens[edges] = accepted[edges + 1]
        closes = accepted[1:-1] & ~accepted[2:]
        closes[edges - 1] = accepted[edges]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The row, within the block, of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code of each hash, place of the first hash with each code)."""
    codes, found = pd.factorize(hashes)
    first = np.empty(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(hashes) - 1, -1, -1)
    return codes, first


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text; ``first`` as in ``Words``."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``starts[i]`` to ``starts[i] + lengths[i]``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; entry ``i`` covers words ``i`` to ``i + size - 1``."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
