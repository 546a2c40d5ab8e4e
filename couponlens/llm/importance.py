"""Resampling documents towards a target: texts whose words are usual there are drawn more often.

The words and word runs of a text fall into hash buckets. A bucket's gain is
how much more frequent it is in the target than in the corpus, and a document's
weight is the mean gain of its runs. Weight plus Gumbel noise gives a score, and
the highest scores are a sample drawn without replacement in proportion to the
weights' exponentials. The noise hangs on the id alone, so reruns agree.

Each batch of texts interns its runs in an open-addressed table, so a run's
bucket is found once however often the run occurs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from couponlens.llm.storage import stored
from couponlens.llm.words import slices, span_array, split_words, text_buffer

#: What every byte of a text becomes: A-Z as a-z, digits and bytes outside ASCII as they are, all others a space.
WORD_BYTES = np.array([b | 32 if chr(b).isalpha() else b if chr(b).isdigit() else 32 for b in range(128)] + [*range(128, 256)], np.uint8)


class RunTable:
    """The distinct byte strings of a batch in an open-addressed table, with a bucket and a count in each slot.

    ``slots`` has the slot of every occurrence. Strings share a slot only when
    their bytes are equal; others with the same hash move on to the next one.
    """

    def __init__(self, runs: np.ndarray, buckets: int):
        size = 1 << max(3, (2 * len(runs)).bit_length())
        keys = np.fromiter(map(xxh64_intdigest, runs), np.uint64, len(runs))
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        holder = np.full(size, -1)
        rest = np.arange(len(runs))
        while len(rest):
            at = self.slots[rest]
            free = holder[at] < 0
            holder[at[free]] = rest[free]
            found = holder[at]
            same = keys[found] == keys[rest]
            same[same] = runs[found[same]] == runs[rest[same]]
            rest = rest[~same]
            self.slots[rest] = (self.slots[rest] + 1) & (size - 1)
        used = np.flatnonzero(holder >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = np.fromiter(map(zlib.crc32, runs[holder[used]]), np.int64, len(used)) % buckets
        self.count = np.bincount(self.slots, minlength=size)


def word_runs(texts: pa.Array, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``shortest`` to ``longest`` words, joined by one space, and the text each belongs to."""
    data, offsets = text_buffer(texts)
    cleaned = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(WORD_BYTES[data])]
    words = split_words(pa.Array.from_buffers(pa.large_string(), len(texts), cleaned))
    own = words.owner()
    # The words end to end, one space after each.
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes)
    at = np.repeat(words.starts - ends + sizes, sizes) + np.arange(sizes.sum())
    joined = np.append(words.data, np.uint8(0x20))[at]
    joined[ends - 1] = 0x20
    runs, texts_of = [], []
    for n in range(shortest, longest + 1):
        first = np.arange(len(own) - n + 1)
        first = first[own[first] == own[first + n - 1]]
        spans = span_array(joined, ends[first] - sizes[first], ends[first + n - 1] - 1)
        runs.append(spans.to_numpy(zero_copy_only=False))
        texts_of.append(own[first])
    return np.concatenate(runs), np.concatenate(texts_of)


def bucket_counts(rows: DataFrame, text: str, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                table = RunTable(word_runs(part["text"], shortest, longest)[0], buckets)
                total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    counted = rows.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, total = counted.toArrow(), np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, one added to each count."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((target + 1.0) * (all_corpus + buckets)) / ((corpus + 1.0) * (all_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def add_weights(docs: DataFrame, gains: np.ndarray, doc_id: str, text: str, shortest: int, longest: int) -> DataFrame:
    """Each document's number of word runs and their mean gain, rounded down: doc_id, n_features, weight."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs, own = word_runs(part["text"], shortest, longest)
                table = RunTable(runs, len(gains))
                # Sums of whole numbers below 2^53, so exact.
                total = np.bincount(own, gains[table.bucket][table.slots], len(part)).astype(np.int64)
                n = np.bincount(own, minlength=len(part))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_features": n, "weight": total // np.maximum(n, 1)})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_features: int = 20,
    shortest: int = 1,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with enough word runs, those like the target's texts more often.

    A word is a run of letters, digits and characters outside ASCII, A-Z as a-z.
    Returns doc_id, n_features, weight, score and rank for every row, the rank
    from 1 for drawn documents and null for the others; equal scores rank by id.
    Null and empty texts have no features and weight 0. A null id has no score
    and is not drawn; repeated ids get the same noise. Without documents the
    result is empty; without target texts all buckets count as equally rare there.
    """
    runs = (text, shortest, longest)
    gains = bucket_gains(bucket_counts(docs, *runs, buckets), bucket_counts(target, *runs, buckets))
    weighed = add_weights(docs, gains, doc_id, *runs)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "resampling-scores")
    return rank_highest(scored, F.col("score").isNotNull() & (F.col("n_features") >= least_features), percent)


def rank_highest(scored: DataFrame, eligible: F.Column, percent: int) -> DataFrame:
    """Add ``rank`` to the highest ``percent`` of the eligible rows by ``score``, ties by ``doc_id``.

    Scores are whole numbers in a narrow range. The rows are counted per score,
    and only those of the scores that are drawn are put in order, each score by itself.
    """
    counts = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = stored(counts.withColumn("higher", higher), "score-places")
    drawn = (places.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] * percent) // 100
    lowest = places.where(F.col("higher") < drawn).agg(F.min("score")).first()[0]
    near = F.coalesce(eligible & (F.col("score") >= F.lit(lowest).cast("long")), F.lit(False))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(near).join(places.select("score", "higher"), "score").withColumn("place", F.col("higher") + within)
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.where(~near).select(*columns, F.lit(None).cast("long").alias("rank")))
