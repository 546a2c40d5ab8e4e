"""Mixing sources to target shares by hash thresholds, without sorting documents.

Each document has a place between 0 and 1 given by a hash. A source gives the
documents below a threshold, chosen so that their words meet the source's
target. The threshold comes from histograms: words are summed by source and
leading hash bits, the bucket in which the running sum crosses the target is
found, and only the documents of that bucket are counted again by their next
bits, until the boundary is one hash value. Thresholds are nested: a larger
target takes the same documents and more.

A target above a source's size takes every document once or twice in full and
the rest by threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
LEVEL_BITS = 15
LEVELS = 4
PLACE_BITS = LEVEL_BITS * LEVELS


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: source, source_size, target.

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes. No target exceeds ``most`` times its source's size;
    what is cut off is shared again by weight. The windows run over one row per
    source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    by_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(most))
    )
    # Sources reach their limit in the order of limit / weight: the first that
    # stays below it fixes the words per unit of weight for all that follow.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = by_source.withColumn("rate", left / weight_left).withColumn(
        "free", F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rate"))
    )
    rate = F.min("free").over(everything)["rate"]
    return shared.withColumn("final", rate).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target")
    )


def _bits(place: Column, level: int) -> Column:
    return F.shiftright(place, PLACE_BITS - LEVEL_BITS * level)


def thresholds(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source, the place below which documents are taken: source, below.

    ``placed`` has source, place and size, ``budgets`` has source and budget.
    The document at the boundary is taken if that brings the sum closer to the
    budget.
    """
    open_ = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("prefix"))
    rows = placed
    for level in range(1, LEVELS + 1):
        running = Window.partitionBy("source").orderBy("bucket")
        inside = rows.join(
            open_, rows["source"].eqNullSafe(open_["source"]) & (_bits(rows["place"], level - 1) == open_["prefix"])
        ).select(rows["source"], "place", "size", "left")
        counted = (
            inside.groupBy("source", "left", _bits(F.col("place"), level).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(running))
        )
        # The crossing bucket, or the last one where all of them fit.
        crossing = counted.groupBy("source", "left").agg(
            F.min(F.when(F.col("upto") > F.col("left"), F.struct("bucket", "words", "upto"))).alias("hit"),
            F.max(F.struct("bucket", "words", "upto")).alias("last"),
        )
        edge = F.coalesce("hit", "last")
        open_ = stored(
            crossing.select(
                "source",
                (F.col("left") - (edge["upto"] - edge["words"])).alias("left"),
                edge["bucket"].alias("prefix"),
                edge["words"].alias("words"),
            ),
            "mix-boundary",
        )
    return open_.select(
        "source", (F.col("prefix") + F.when(2 * F.col("left") >= F.col("words"), 1).otherwise(0)).alias("below")
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size (words), source_size, target (its source's) and taken,
    one row per input row; a document is taken whole, 0 to ``most`` times, so
    ``taken / size`` is its number of copies. Null texts have size 0; a null
    source is a source of its own. Places depend only on a row's id and text:
    reruns agree, and rows that repeat both are taken together. An empty table
    gives an empty result.
    """
    placed = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text)), 64 - PLACE_BITS).alias("place"),
        ),
        "mix-sizes",
    )
    targets = source_targets(placed, weights, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    targets = stored(targets, "mix-targets")
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    plan = targets.join(
        thresholds(placed, budgets).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left"
    ).drop("of")
    plan = plan.withColumnRenamed("source", "of")
    copies = F.col("whole") + F.when(F.col("place") < F.col("below"), 1).otherwise(0)
    return placed.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.least(copies, F.lit(most))).cast("long").alias("taken")
    )
