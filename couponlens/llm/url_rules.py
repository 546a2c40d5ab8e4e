"""Verdicts on URLs from a list of canonical URLs, with a blocked Bloom filter before an exact join.

A listed URL covers its host, all subdomains and every path that begins with
its own. Each distinct URL is looked up under all hosts and paths that could
cover it. Nearly all of these are on no list, and a Bloom filter drops them
before the join: each key sets four bits in one 64-bit block, so a lookup reads
one block. The exact join on host and path then removes false hits, and the
longest listed URL decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
MOST_BLOCKS = 1 << 18
BITS_PER_KEY = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: after the first ``://``, split at the first ``/``; query and fragment cut off.

    Only A-Z are lower-cased, and only in the host. Both are empty for a null
    URL and one without ``://``.
    """
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/]*)", 1), upper, lower)
    return host, F.regexp_extract(rest, r"(?s)^[^/]*(.*)", 1)


def _place(blocks: int) -> tuple[Column, Column]:
    """The block of a key and its bits in it."""
    key = F.xxhash64("rule_host", "rule_path")
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(key, 6 * k).bitwiseAND(F.lit(63))
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")))
    return F.pmod(F.shiftrightunsigned(key, 6 * BITS_PER_KEY), F.lit(blocks)), bits


def bloom_filter(rules: DataFrame) -> tuple[DataFrame, int]:
    """The filter's blocks that have any bit, and how many blocks there are.

    The filter has at most ``MOST_BLOCKS`` rows of 16 bytes, however long the
    list; a longer list only lets more false hits through to the join.
    """
    blocks = max(1, min(MOST_BLOCKS, rules.count() // KEYS_PER_BLOCK))
    block, bits = _place(blocks)
    return rules.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("bits")), blocks


def judge_urls(
    pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """The verdict on each page's URL: page_id, host, path, rule, verdict, one row per input row.

    ``rules`` has host (lower case), path and verdict. ``rule`` is the listed
    host and path that decided, null where none covers the URL; its verdict is
    then ``otherwise``. Where a rule is listed twice, the smaller verdict
    counts. Null URLs have no host, path or rule. An empty list covers nothing.
    """
    listed = rules.groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).agg(
        F.min("verdict").alias("listed")
    )
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    lengths = F.broadcast(listed.select(F.char_length("rule_path").alias("length")).distinct())
    keys = rows.select("host", "path").distinct().join(lengths, F.char_length("path") >= F.col("length"))
    keys = keys.select("host", "path", F.explode(hosts).alias("rule_host"), F.expr("left(path, length)").alias("rule_path"))
    blocks, n_blocks = bloom_filter(listed)
    block, bits = _place(n_blocks)
    possible = (
        keys.withColumns({"block": block, "wanted": bits})
        .join(F.broadcast(blocks), "block")
        .where(F.col("bits").bitwiseAND(F.col("wanted")) == F.col("wanted"))
    )
    rule = F.concat("rule_host", "rule_path")
    found = (
        possible.join(listed, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.char_length(rule), rule.alias("rule"), "listed")).alias("best"))
    )
    return rows.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.listed", F.lit(otherwise)).alias("verdict")
    )
