"""Idempotent micro-batch outputs.

Each micro-batch writes its rows to ``<out>/batch_id=<id>``, replacing that
folder. A batch that is replayed after a failure rewrites the same folder
with the same rows, so nothing is counted twice; readers fold the folders
back into one result.

For upsert logs (each batch writes the keys it changed), every few batches
the folded result is also written as a snapshot under
``<out>/_snapshots/upto=<id>`` (a folder Spark's readers skip). Readers then
fold only the latest snapshot and the batches after it, so reading cost does
not grow with the age of the stream. Nothing is deleted; a replayed batch
rewrites the same snapshot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def batch_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows written so far, with their ``batch_id``."""
    return spark.read.parquet(out_dir)


SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[int, DataFrame] | None:
    try:
        snaps = spark.read.parquet(f"{out_dir}/{SNAPSHOTS}")
    except AnalysisException:
        return None
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None
    return int(upto), snaps.where(F.col("upto") == F.lit(upto)).drop("upto")


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """For each key, the values written by the latest batch that changed it (an upsert log, read).

    Starts from the latest snapshot, if any, and folds in only later batches
    (pruned by the ``batch_id`` partition value).
    """
    rows = batch_rows(spark, out_dir)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    snapshot = _latest_snapshot(spark, out_dir)
    if snapshot is not None:
        upto, snap = snapshot
        rows = rows.where(F.col("batch_id") > F.lit(upto)).unionByName(
            snap.select(*keys, *values).withColumn("batch_id", F.lit(upto).cast(rows.schema["batch_id"].dataType))
        )
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def write_upsert_batch(df: DataFrame, out_dir: str, batch_id: int, keys: list[str], snapshot_every: int = 0) -> None:
    """Write a batch of changed keys; every ``snapshot_every`` batches also write the folded result."""
    write_batch(df, out_dir, batch_id)
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        folded = latest_per_key(df.sparkSession, out_dir, keys)
        folded.write.mode("overwrite").parquet(f"{out_dir}/{SNAPSHOTS}/upto={batch_id}")


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of the latest batch, when each batch writes a whole snapshot."""
    rows = batch_rows(spark, out_dir)
    last = rows.agg(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == last).drop("batch_id")
