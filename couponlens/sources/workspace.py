"""Where jobs write: output folders and the checkpoint folder of the session.

Outputs go under ``spark.couponlens.outputDir`` when the session sets it, else
under the session's warehouse folder, both of which are shared storage on a
cluster. Every call takes a new sub-folder, so results returned lazily by one
call are never overwritten by the next.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.couponlens.outputDir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/couponlens_output"
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def passing_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for rows that are needed only inside the ``with`` block; it is removed at its end."""
    path = new_output_dir(spark, job)
    try:
        yield path
    finally:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the output root is used, so
    checkpoints land on the same shared storage as the outputs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
