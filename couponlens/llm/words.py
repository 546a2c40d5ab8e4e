"""Words and word sequences of whole Arrow text columns, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled in slices of two megabytes,
so memory does not depend on how many rows a batch has; a text longer than
that forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = (2 << 20) - 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BYTE_BASE = 0x9E3779B97F4A7C15 | 1
WORD_BASE = 0xC2B2AE3D27D4EB4F | 1


@dataclass
class Words:
    """The words of some texts, in order.

    ``data`` holds the texts' bytes end to end and ``offsets`` where each text
    begins; ``starts`` and ``ends`` bound each word in ``data``; ``first[i]`` is
    the number of the first word of text ``i`` (one more entry than texts).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class Memo:
    """Remembers what a function gives for distinct byte strings, up to a number of bytes in all."""

    #: Bytes that a remembered pair takes beside its own.
    OVERHEAD = 170

    def __init__(self, learn: Callable[[list[bytes]], Iterable[tuple[bytes, bytes]]], most_bytes: int = 32 << 20):
        self.learn, self.most_bytes, self.known, self.bytes = learn, most_bytes, {}, 0

    def __call__(self, distinct: list[bytes]) -> list[bytes]:
        found = [*map(self.known.get, distinct)]
        if None in found:
            if self.bytes > self.most_bytes:
                self.clear()
                found = [None] * len(distinct)
            new = dict(self.learn([x for x, y in zip(distinct, found, strict=True) if y is None]))
            self.bytes += sum(map(len, new)) + sum(map(len, new.values())) + self.OVERHEAD * len(new)
            self.known.update(new)
            found = [*map(self.known.get, distinct)]
        return found

    def clear(self) -> None:
        self.known, self.bytes = {}, 0


_held: dict[tuple, object] = {}


def held(make: Callable, *args):
    """``make(*args)``, kept for the next task of this Python worker until another model takes its place."""
    if (make, args) not in _held:
        _held.clear()
        _held[make, args] = make(*args)
    return _held[make, args]


def placed_values(values: list[bytes], codes: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of each code end to end, and where each code's begin."""
    placed = pa.array(values, pa.large_binary()).take(codes)
    first = np.frombuffer(placed.buffers()[1], np.int64)[: len(placed) + 1] // np.dtype(kind).itemsize
    return np.frombuffer(placed.buffers()[2] or b"", kind)[: first[-1]], first


def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``marks`` from each bound to the next."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return np.diff(total[bounds])


class _Powers:
    """Powers of an odd number modulo 2^64 and their inverses, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(16, int(n - 1).bit_length())
            self.up, self.down = (self._table(x, size) for x in (self.base, self.inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_BYTES, _WORDS = _Powers(BYTE_BASE), _Powers(WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the splitmix64 finisher)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and the offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts together stay under ``limit`` bytes, or single rows."""
    sizes = np.frombuffer(pa.compute.binary_length(batch.column(column)).fill_null(0).cast(pa.int64()).buffers()[1], np.int64)
    total, start = np.cumsum(sizes[: len(batch)]), 0
    while start < len(batch):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array) -> Words:
    """Find every word of every text."""
    data, offsets = text_buffer(texts)
    inside = ~IS_SPACE[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first_bytes, last_bytes = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[first_bytes] = inside[first_bytes]
    end[last_bytes] = inside[last_bytes]
    starts = np.flatnonzero(begin)
    return Words(data, offsets, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z turned into a-z, all other bytes unchanged."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
    up, down = _BYTES.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_windows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of words ``starts[i]`` to ``ends[i]``, from the words' own hashes."""
    up, down = _WORDS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_starts(words: Words, size: int) -> np.ndarray:
    """The first word of every run of ``size`` words that lies within one text."""
    starts = np.arange(len(words.starts))
    return starts[starts + size <= np.repeat(words.first[1:], words.counts)]


def span_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as an Arrow binary column."""
    sizes = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])
