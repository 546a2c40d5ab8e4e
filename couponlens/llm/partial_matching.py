"""Prediction by partial matching: the code length of a text under a model of byte contexts.

The model is a trie of contexts of up to ``ORDER`` bytes with the bytes seen
after each. A byte is predicted by the longest known context; where that never
saw it, the model escapes to the next shorter one, with a probability that
grows with the different bytes seen there. Bytes that a longer context would
have predicted are excluded below it. As a context's bytes also occur after
its shorter contexts, what is excluded depends on one longer context alone, so
all totals are known before any text is scored.

Every task has the whole trie while it is small. A larger one is dealt by
context, and gives the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from couponlens.llm.byte_contexts import CODED_BYTES, add_up, codes_of, count_codes, distinct_codes, find, largest_part
from couponlens.llm.dealt_model import DealtModel, add_total, ending
from couponlens.llm.storage import stored
from couponlens.llm.words import slices

ORDER = 4
#: Leaves of a trie that every task has; of a larger one, every task has the scores of so many frequent leaves.
MOST_LEAVES = 2_000_000
SYMBOLS = 256


class ContextTrie:
    """Counts of every context length, from the counts of the longest.

    Where these are only a part of all, ``pairs`` has the codes and counts of
    two bytes over all of them, for the contexts of no byte and of one.
    """

    def __init__(
        self, codes: np.ndarray, counts: np.ndarray, order: int = ORDER, pairs: tuple[np.ndarray, np.ndarray] | None = None
    ):
        self.order = order
        self.codes, self.counts, self.contexts, self.totals, self.kinds = [], [], [], [], []
        for k in range(order + 1):
            mask = np.uint64((1 << 8 * (k + 1)) - 1)
            longest, n = pairs if pairs and k < 2 else (codes, counts)
            level, n = add_up(longest & mask, n) if len(longest) else (longest, n)
            contexts, begins = np.unique(level >> np.uint64(8), return_index=True)
            self.codes.append(level)
            self.counts.append(n)
            self.contexts.append(contexts)
            self.totals.append(np.add.reduceat(n, begins) if len(n) else n)
            self.kinds.append(np.diff(begins, append=len(level)))
        # What a shorter context has left when the bytes of a longer one are excluded, by longer context.
        self.left_total, self.left_kinds = [None], [None]
        for k in range(1, order + 1):
            shorter = np.uint64((1 << 8 * k) - 1)
            place, _ = find(self.contexts[k], self.codes[k] >> np.uint64(8))
            excluded = self.counts[k - 1][find(self.codes[k - 1], self.codes[k] & shorter)[0]] if len(self.codes[k]) else counts
            parent, _ = find(self.contexts[k - 1], self.contexts[k] & (shorter >> np.uint64(8)))
            used = np.bincount(place, excluded, len(self.contexts[k])).astype(np.int64)
            self.left_total.append(self.totals[k - 1][parent] - used if len(self.codes[k]) else counts)
            self.left_kinds.append(self.kinds[k - 1][parent] - self.kinds[k] if len(self.codes[k]) else counts)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each code's last byte after the bytes before it."""
        score, open_ = np.zeros(len(codes)), np.arange(len(codes))
        above = np.full(len(codes), -1)
        for k in range(self.order, -1, -1):
            if not len(open_):
                break
            code = codes[open_] & np.uint64((1 << 8 * (k + 1)) - 1)
            context, known = find(self.contexts[k], code >> np.uint64(8))
            total = np.where(known, self.totals[k][context] if len(self.totals[k]) else 0, 0)
            kinds = np.where(known, self.kinds[k][context] if len(self.kinds[k]) else 0, 0)
            if k < self.order and len(self.contexts[k + 1]):
                longer = above[open_]
                total = np.where(longer >= 0, self.left_total[k + 1][longer], total)
                kinds = np.where(longer >= 0, self.left_kinds[k + 1][longer], kinds)
            place, seen = find(self.codes[k], code)
            counts = np.where(seen, self.counts[k][place] if len(self.counts[k]) else 0, 0)
            weight = np.where(seen, counts, kinds)
            # A context with nothing left, or never seen, passes on for free.
            counted = weight > 0
            score[open_[counted]] += np.log10(weight[counted] / (total + kinds)[counted])
            above[open_] = np.where(known, context, -1)
            open_ = open_[~seen]
        score[open_] -= np.log10(SYMBOLS - len(self.codes[0]))
        return score


def train(docs: DataFrame, order: int = ORDER, most_leaves: int = MOST_LEAVES) -> ContextTrie | DealtModel:
    """A model of all of the column ``text``."""
    counted = stored(count_codes(docs, order + 1), "byte-contexts")
    if order < 2 or counted.count() <= most_leaves:
        return ContextTrie(*_arrays(counted.toArrow()), order)
    pairs = _arrays(counted.groupBy(ending(F.col("code")).alias("code")).agg(F.sum("n").alias("n")).toArrow())

    def score(known: pa.Table, codes: np.ndarray) -> np.ndarray:
        return ContextTrie(*_arrays(known), order, pairs).log10(codes)

    tables = counted.withColumn("ending", ending(F.shiftright("code", 8)))
    return DealtModel(tables, largest_part(counted, most_leaves), score, order + 1)


def _arrays(counted: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return counted["code"].to_numpy().view(np.uint64), counted["n"].to_numpy()


def scorer(spark: SparkSession, model: ContextTrie) -> Callable[[pa.Array], np.ndarray]:
    """A function for tasks that gives the log10 probability of each text, its end included."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> np.ndarray:
        trie = shared.value
        codes, first = codes_of(texts, trie.order + 1)
        values, places = distinct_codes(codes)
        return np.add.reduceat(trie.log10(values)[places], first[:-1])

    return score


def add_score(docs: DataFrame, model: ContextTrie | DealtModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the log10 probability of each text, its end included; a null text counts as empty.

    Divided by ``-log10(2)`` it is the text's code length in bits. A column of
    that name is replaced.
    """
    docs = docs.drop(name)
    if isinstance(model, DealtModel):
        return add_total(docs, model, text, name)
    measure = scorer(docs.sparkSession, model)
    schema = StructType([*docs.schema, StructField(name, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, CODED_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(measure(part[text]))], [*part.schema.names, name])

    return docs.mapInArrow(score, schema)
