"""Vectorised work on whole batches of texts: UTF-8 bytes, word spans and hashes.

An Arrow batch of texts is one long byte buffer with a boundary per text.
These helpers keep it that way: a few numpy passes over the buffer find every
word of every text and hash words or runs of consecutive words, so no Python
code runs per word.  Nothing is cut off: a text of any length is one slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: bytes of ``[^\x20\x09-\x0D]``: everything but ASCII white space
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: bytes of ASCII letters and digits and of every non-ASCII character
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: A-Z to a-z, every other byte unchanged
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
BYTE_KEYS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers (a fixed bijection for each seed)."""
    x = x ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & ((1 << 64) - 1))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers_upto(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; sizes are rounded up so that few tables are built."""
    return _powers_upto(1 << max(16, (n - 1).bit_length()), base)[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, from one running sum over all values."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(n, _STEP), out=sums[1:]) if n else None
    return mix((sums[ends] - sums[starts]) * _powers(n + 1, _STEP_INVERSE)[starts])


@dataclass
class Texts:
    """Texts as one byte buffer: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """From an Arrow string column; a null is an empty text."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string()).fill_null("")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


@dataclass
class Words:
    """All words of some texts: byte spans, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # words of text i are first[i] .. first[i + 1] - 1

    @classmethod
    def of(cls, texts: Texts, members: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
        """Maximal runs of the bytes in ``members``; ``lower`` hashes A-Z as a-z."""
        inside = np.zeros(len(texts.data) + 2, np.int8)
        inside[1:-1] = members[texts.data]
        change = np.diff(inside)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        cuts = texts.bounds[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(texts.data))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # two texts that touch within a run
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        keys = (BYTE_KEYS[LOWER] if lower else BYTE_KEYS)[texts.data]
        return cls(starts, ends, run_hashes(keys, starts, ends), np.searchsorted(starts, texts.bounds))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, first): each text's runs of ``size`` consecutive words, in order; shorter texts have none."""
        per_text = np.maximum(self.counts() - size + 1, 0)
        first = np.concatenate([[0], np.cumsum(per_text)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], per_text)
        return run_hashes(self.hashes, at, at + size), first


#: bytes of text that are worked on at a time; numpy needs some thirty times as much for them
AT_ONCE = 1 << 21


def _cuts(column: pa.Array) -> list[tuple[int, int]]:
    """(start, length) of stretches of rows with about ``AT_ONCE`` bytes of text; a longer text is one stretch."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64))
    cuts, start = [], 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + AT_ONCE, side="right")))
        cuts.append((start, end - start))
        start = end
    return cuts


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` holds a bounded number of bytes."""
    for batch in batches:
        for start, length in _cuts(batch["text"]):
            yield batch.slice(start, length)


def text_udf(returns: str) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """An Arrow UDF on columns of which the first holds texts; it sees a bounded number of bytes at a time."""

    def define(work: Callable[..., pa.Array]) -> Callable[..., Column]:
        def whole(text: pa.Array, *more: pa.Array) -> pa.Array:
            cuts = _cuts(text) or [(0, 0)]
            return pa.concat_arrays([work(*[column.slice(*cut) for column in (text, *more)]) for cut in cuts])

        return F.arrow_udf(whole, returns)

    return define
