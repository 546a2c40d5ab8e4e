"""Rankings: global positions and top-k per group, without funnelling rows into one task.

A window with no ``partitionBy`` moves every row into a single task. The global
rank here instead sorts with a range shuffle, reads each row's position within
its sorted partition from ``monotonically_increasing_id`` (the partition index
sits in the upper 31 bits, the position in the lower 33), and adds the number
of rows in earlier partitions - a table with one row per partition. The
tagged rows are checkpointed first, so a recomputed task cannot reassign
positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponlens.sources.workspace import ensure_checkpoint_dir

_POSITION_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order``; ``order`` must be a total order for stable ranks."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: the running total is cheap and bounded by the partition count.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("int")
    )
    return ranked.drop("_mid", "_part", "_pos", "_offset")


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    ``row_number() <= k`` lets Spark place a partial group limit before the
    shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
