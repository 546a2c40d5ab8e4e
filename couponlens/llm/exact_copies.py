"""Exact copies by an extendible-hash index of the distinct texts.

The directory maps the leading bits of a text's 64-bit hash to a bucket, and
doubles (uses one more bit) while a bucket holds more hashes than its capacity.
A bucket is a range of hash values. Texts go to the task that owns their bucket,
which compares them byte by byte, chains different texts of the same hash, and
writes the bucket, sorted, to shared storage. Every document then looks its text
up in the index.

Texts with very many copies fold into one row per task on the way to their
bucket, so a text that a third of all rows share costs no more than others.
Only DataFrame expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.storage import stored, unused

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_ENTRIES = 1 << 10
HASH_BITS = 64
#: Texts with more copies than one in so many rows fold before they move. There are fewer of them than this.
MOST_FOLDED = 10_000


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def bucket_of(key: Column, depth: int) -> Column:
    """The directory slot of a hash: its ``depth`` leading bits."""
    return F.shiftrightunsigned(key, HASH_BITS - depth) if depth else F.lit(0).cast("long")


def directory_depth(hashes: DataFrame, capacity: int) -> int:
    """The number of leading hash bits at which no bucket is overfull. ``hashes`` has each ``key`` once.

    Doubling starts at the depth below which some bucket must be overfull
    whatever the hashes are, and goes on to where the overfull buckets split.
    """
    depth = max(0, math.ceil(math.log2(max(1, hashes.count()) / capacity)))
    while True:
        loads = hashes.groupBy(bucket_of(F.col("key"), depth).alias("bucket")).agg(
            F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        same_bits = HASH_BITS - F.length(F.bin(F.col("low").bitwiseXOR(F.col("high"))))
        split = loads.where(F.col("n") > capacity).agg(F.max(same_bits + 1)).first()[0]
        if split is None:
            return depth
        depth = split


def build_index(rows: DataFrame, hashes: DataFrame, depth: int) -> DataFrame:
    """One entry per distinct text of ``rows`` (``doc_id``, ``key``, ``text`` normalised), by the owner of its bucket.

    ``hashes`` has the number of ``copies`` of each key. Columns: bucket, key,
    chain (place among the texts with that hash), text_sha256, keep_id
    (smallest id), group_size.
    """
    total = hashes.agg(F.sum("copies")).first()[0] or 0
    often = F.broadcast(hashes.where(F.col("copies") > max(MOST_FOLDED, total) / MOST_FOLDED).select("key"))
    texts = ["bucket", "key", "text"]
    merged = F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    single = rows.select(
        bucket_of(F.col("key"), depth).alias("bucket"),
        "key",
        "text",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    folded = single.join(often, "key", "left_semi").groupBy(texts).agg(*merged)
    owned = single.join(often, "key", "left_anti").unionByName(folded).repartition("bucket")
    entries = owned.groupBy(texts).agg(*merged).withColumn("text_sha256", F.sha2("text", 256)).drop("text")
    chains = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    return stored(entries.withColumn("chain", F.row_number().over(chains)), "text-index")


def exact_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    hashed: Callable[..., Column] = F.xxhash64,
    capacity: int = BUCKET_ENTRIES,
) -> DataFrame:
    """For each row, the row that stays of those with the same text.

    Texts are the same when equal after each run of white space became one
    space. Returns doc_id, keep_id, group_size, kept and text_sha256, one row
    per input row; other columns of ``docs`` are not read. Null texts count as
    empty. The smallest id stays, null ids only where a text has no other; of
    rows that repeat both id and text, one stays. An empty table gives an empty
    result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("text"))
    rows = rows.withColumn("key", hashed("text"))
    probes = stored(rows.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-hashes")
    hashes = stored(probes.groupBy("key").agg(F.count(F.lit(1)).alias("copies")), "distinct-hashes")
    depth = directory_depth(hashes, capacity)
    index = build_index(rows, hashes, depth)
    # The directory leads to a bucket, the hash to a chain in it, and the digest to the entry on the chain.
    found = probes.withColumn("bucket", bucket_of(F.col("key"), depth)).join(index, ["bucket", "key", "text_sha256"])
    stays = found.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    repeats = Window.partitionBy("text_sha256").orderBy("doc_id")
    first = stays.withColumn("kept", F.row_number().over(repeats) == 1)
    rest = found.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).withColumn("kept", F.lit(False))
    return first.unionByName(rest).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    id_, sha, own = (unused(name, docs) for name in ("kept_id", "kept_sha", "text_sha"))
    kept = exact_copies(docs, doc_id, text).where("kept").select(F.col("doc_id").alias(id_), F.col("text_sha256").alias(sha))
    marked = docs.withColumn(own, F.sha2(normalised(F.col(text)), 256))
    rows = marked.join(kept, F.col(doc_id).eqNullSafe(F.col(id_)) & (F.col(own) == F.col(sha)), "left_semi")
    return rows.dropDuplicates([doc_id, own]).select(*docs.columns)
