"""A filter that tells tasks which hashed keys a table may have.

It lets a scan drop most rows whose keys a later exact join would drop anyway.
It grows with the number of keys up to 64 MB, where 67 million keys give less
than a tenth of false hits. More keys give more of them, which cost time, never results.
Keys are hashes, of which the lowest bits place a key: these must be evenly
spread, the highest need not be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys in a block of 64 bits, at most on average, and blocks in a filter, as a power of two.
BLOCK_KEYS = 8
MOST_BLOCK_BITS = 23


def key_filter(table: DataFrame, key: str) -> Broadcast:
    """Broadcast the filter of one column; at most a row for each block reaches the driver.

    The table is read twice, so it should be stored.
    """
    size = 1 << min(MOST_BLOCK_BITS, (table.count() // BLOCK_KEYS).bit_length())
    one, value = F.lit(1).cast("long"), F.col(key)
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bit = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", one, bit))
    block = F.shiftrightunsigned(value, 18).bitwiseAND(F.lit(size - 1))
    blocks = table.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("bits")).toArrow()
    filled = np.zeros(size, np.int64)
    filled[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return table.sparkSession.sparkContext.broadcast(filled.view(np.uint64))


def maybe_in(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where the table surely lacks a key."""
    one, low = np.uint64(1), np.uint64(63)
    wanted = one << (keys & low) | one << (keys >> np.uint64(6) & low) | one << (keys >> np.uint64(12) & low)
    return filled[keys >> np.uint64(18) & np.uint64(len(filled) - 1)] & wanted == wanted


def rows_maybe_in(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` the table lacks, for an exact join of long rows to follow.

    The column must have one type in both.
    """
    known, columns = key_filter(table.select(F.xxhash64(column).alias("key")), "key"), rows.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["_key"].to_numpy().view(np.uint64)
            yield batch.select(columns).filter(pa.array(maybe_in(known.value, keys)))

    return rows.withColumn("_key", F.xxhash64(column)).mapInArrow(keep, rows.schema)
