"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from couponlens.sources.workspace import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one table of one run, under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as read from there.

    What follows reads the files instead of computing ``df`` again, and the loss
    of an executor costs only the tasks that were running on it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, *tables: DataFrame) -> str:
    """``name``, with underscores before it until no table has a column of that name in any case."""
    taken = {column.lower() for table in tables for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
