"""Sinks: managed tables, Parquet copies, CSV exports and ordered text reports.

Every writer replaces earlier output. None of them funnels rows through one
task: CSV and text are written as part files, one per partition, and a single
file is only produced on request. An ordered report keeps its order because a
sorted DataFrame is range-partitioned, so part ``i`` holds the ``i``-th range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponlens.sources.workspace import new_output_dir

# Lines per text part file; bounds the size of every part so it can be read back whole.
REPORT_LINES_PER_FILE = 1_000_000
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database that the table's name has before its dot, if any and if missing.

    It gets a folder of its own. A session whose catalog does not know the
    tables of earlier sessions then never meets their files.
    """
    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{new_output_dir(spark, database)}'")


def save_table(df: DataFrame, name: str) -> None:
    """Save ``df`` as the managed table ``name``, replacing any table of that name."""
    ensure_database(df.sparkSession, name)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def table_or_parquet(spark: SparkSession, name: str, parquet_path: str | None) -> DataFrame:
    """Rows of the table ``name`` when the catalog has it, else the Parquet copy at ``parquet_path``."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if parquet_path is None:
        raise ValueError(f"table {name!r} does not exist and no Parquet copy was given")
    return spark.read.parquet(parquet_path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, open_files: int = 0) -> None:
    """Write ``df`` as Parquet, divided by the ``partition_by`` columns if given.

    A task sorts its rows by those columns to write one partition after
    another, which holds all of them in memory. With ``open_files`` it keeps
    that many partitions open instead and sorts only rows of further ones.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, open_files or before)
    try:
        writer.parquet(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """CSV export with an optional header line; ``single_file`` forces one part (one task)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", header).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    return spark.read.schema(schema).option("header", header).option("enforceSchema", False).csv(path)


def write_text_report(lines: DataFrame, path: str, lines_per_file: int = REPORT_LINES_PER_FILE) -> None:
    """Write one string column, in the DataFrame's order, as plain text lines."""
    (lines.write.mode("overwrite").option("maxRecordsPerFile", lines_per_file).text(path))


def report_line(*cols: Column | str) -> Column:
    """Values joined by single spaces."""
    return F.concat_ws(" ", *[F.col(c) if isinstance(c, str) else c for c in cols])


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a text report back as ``line_no, line``, numbered in report order.

    Each part file is read whole (parts are bounded by ``REPORT_LINES_PER_FILE``)
    and split into its lines with their positions. Parts are ordered by their
    task number and file counter from the part name; a table with one row per
    part gives each part's starting line number.
    """
    files = (
        spark.read.text(path, wholetext=True)
        .select(F.col("value"), F.col("_metadata.file_name").alias("file"))
    )
    name_pattern = r"^part-([0-9]+)-.*?(?:-c([0-9]+))?\.txt"
    parts = files.select(
        "file",
        F.regexp_extract("file", name_pattern, 1).cast("bigint").alias("task"),
        F.coalesce(F.regexp_extract("file", name_pattern, 2).try_cast("bigint"), F.lit(0)).alias("counter"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line"),
    )
    # An empty part file has no lines, but splitting its empty text gives one; drop those.
    parts = parts.join(
        files.where(F.col("value") == F.lit("")).select("file"), "file", "left_anti"
    )
    sizes = parts.groupBy("file", "task", "counter").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.withColumn(
        "start",
        F.coalesce(
            F.sum("n").over(Window.orderBy("task", "counter", "file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("file", "start")
    return parts.join(F.broadcast(offsets), "file").select(
        (F.col("start") + F.col("pos") + F.lit(1)).cast("bigint").alias("line_no"), "line"
    )
