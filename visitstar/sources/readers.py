"""Readers.

Tables live in a folder as ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Readers return lazy DataFrames; Catalyst pushes the filters and
column selections of later operators into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one stored table by name."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The backlog as a table: (source_file, line_no, line)."""
    return read_table(spark, folder, "visit_lines")


def read_visit_files(spark: SparkSession, pattern: str | list[str], numbered: bool = True) -> DataFrame:
    """The backlog as JSON-lines files: (source_file, line_no, line).

    Only ``\n`` ends a line, so a trailing carriage return stays part of the
    text it belongs to.  A large file is read in several splits; lines are
    numbered inside their split (a window bounded by the split size, never by
    the file size) and each split adds the line count of the splits before it
    in the same file, taken from a small per-split count table.  The join
    with that table reuses the window's partitioning, so the lines are
    shuffled once.  Without ``numbered`` they aren't shuffled at all and
    ``line_no`` is NULL; no table of a rebuild needs it.
    """
    from pyspark.sql.window import Window

    raw = (
        spark.read.option("lineSep", "\n")
        .text(pattern)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
    )
    if not numbered:
        return raw.select("source_file", F.lit(None).cast("bigint").alias("line_no"), "line")
    in_split = Window.partitionBy("source_file", "_block").orderBy("_pos")
    numbered = raw.withColumn("_within", F.row_number().over(in_split))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        raw.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
        .select("source_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    return numbered.join(offsets, ["source_file", "_block"]).select(
        "source_file", (F.col("_start") + F.col("_within")).cast("bigint").alias("line_no"), "line")


def stream_path(path: str) -> str:
    """Path a file stream source accepts: a folder, or a glob naming one file.

    The streaming file source lists a folder; a single local file is turned
    into a one-file glob so it can be replayed as a stream.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as an unbounded stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(folder, name)))


def deal_evenly(df: DataFrame) -> DataFrame:
    """Deal rows evenly over at least as many tasks as there are cores, before CPU-heavy parsing.

    Unlike ``spread`` this doesn't trust the number of a scan's tasks: all rows
    of a file with one row group come from a single one of them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, df.rdd.getNumPartitions()))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks before CPU-heavy parsing.

    A large input already splits into many tasks and is returned as it is;
    a small one (a single file or row group) would otherwise be parsed by a
    single task while the other cores idle.  The default minimum is the
    session's default parallelism.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    return df.repartition(target) if current < target else df
