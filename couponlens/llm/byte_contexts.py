"""Bytes of texts with the bytes before them, as single numbers, and their counts over a table.

A code holds a byte in its lowest eight bits, the byte before it in the next
eight, and so on. The byte 0xFF, which UTF-8 never uses, stands before a
text's first byte and ends the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.words import slices, text_buffer

EDGE = 0xFF
#: Bytes of text that are coded at once: each takes several numbers of eight bytes.
CODED_BYTES = 1 << 19
#: Counts that a task gathers before it adds up equal codes; with as many left afterwards as half of it, it passes them on.
PENDING = 1_000_000


def codes_of(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The code of ``length`` bytes at every byte and end of every text, and where each text's codes begin."""
    data, offsets = text_buffer(texts)
    n = len(offsets) - 1
    sizes = np.diff(offsets) + 1
    padded = np.full(len(data) + n * length, EDGE, np.uint64)
    own = np.repeat(np.arange(n), sizes - 1)
    padded[np.arange(len(data)) + own * length + length - 1] = data
    codes = padded.copy()
    for k in range(1, length):
        codes[k:] |= padded[:-k] << np.uint64(8 * k)
    first = np.concatenate([[0], np.cumsum(sizes)])
    return codes[np.arange(first[-1]) + np.repeat(np.arange(n) * (length - 1), sizes) + length - 1], first


def distinct_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, and the place of each code among them."""
    coded = pa.array(codes).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def add_up(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal codes as one, in order, with the sum of their counts."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    begins = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[begins], np.add.reduceat(counts, begins)


def count_values(rows: DataFrame, values_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """How often each 64-bit value occurs that ``values_of`` gives for the column ``text``: code, n."""

    def counted(values: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"code": values.view(np.int64), "n": numbers})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, pending = [], [], 0
        for batch in batches:
            for part in slices(batch, limit=CODED_BYTES):
                values, places = distinct_codes(values_of(part["text"]))
                codes.append(values)
                counts.append(np.bincount(places, minlength=len(values)))
                pending += len(values)
                if pending > PENDING:
                    merged = add_up(np.concatenate(codes), np.concatenate(counts))
                    codes, counts, pending = [merged[0]], [merged[1]], len(merged[0])
                    if 2 * pending > PENDING:
                        yield counted(*merged)
                        codes, counts, pending = [], [], 0
        if codes:
            yield counted(*add_up(np.concatenate(codes), np.concatenate(counts)))

    return rows.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def count_codes(rows: DataFrame, length: int) -> DataFrame:
    """How often each code of ``length`` bytes occurs in the column ``text``: code, n."""
    return count_values(rows, lambda texts: codes_of(texts, length)[0])


def find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted array, and which of them are there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    places = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return places, known[places] == values


def largest_part(counted: DataFrame, most: int) -> DataFrame:
    """The codes with the highest counts, ``most`` of them at most, cut at one count so that ties stay together."""
    frequencies = counted.groupBy("n").agg(F.count(F.lit(1)).alias("codes")).orderBy(F.desc("n")).toLocalIterator()
    total = 0
    for row in frequencies:
        total += row["codes"]
        if total > most:
            return counted.where(F.col("n") > row["n"])
    return counted
