"""Tables written by micro-batches: reading them, and merging their many small files.

A merge rewrites a table as a copy beside it, logs that the copy is complete,
then puts the copy in the table's place and logs that too.  Whoever reads the
table in between reads the copy, and the next ingest or merge finishes what was
interrupted.  So rows are neither lost nor repeated, wherever it stops.

The newest micro-batch of each stream keeps its own files, because a stream
that was stopped may write it again; all older ones are merged.  Merge while
the ingest stands still: between bounded runs, or after stopping it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from visitstar import schemas as S
from visitstar.sinks.tables import LOAD_ID, MONTH, overwrite_table

#: Load id of merged rows.
MERGED = "merged"
INGESTED = (*S.STAR_TABLES, "dead_letters")
PARTITIONS = {
    "sessions": [LOAD_ID],
    "pageview_events": [MONTH, LOAD_ID],
    "addtocart_events": [MONTH, LOAD_ID],
    "purchase_events": [MONTH, LOAD_ID],
    "dead_letters": [LOAD_ID],
    "realtime_events": [LOAD_ID],
    "open_windows": [LOAD_ID],
    "live_clicks": [LOAD_ID],
}
SCHEMAS = {
    **S.STAR_TABLES,
    "dead_letters": S.DEAD_LETTERS,
    "realtime_events": S.REALTIME_EVENTS,
    "open_windows": S.REALTIME_EVENTS,
    "live_clicks": StructType([StructField("url", StringType(), True), StructField("visits", LongType(), True),
                               StructField("batch", LongType(), True)]),
}


def table_schema(name: str) -> StructType:
    return StructType([*SCHEMAS[name].fields, *[StructField(c, StringType(), True) for c in PARTITIONS.get(name, [])]])


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table written by micro-batches; a table never written reads as empty.

    While a merge of its files is being put in place, the merged copy is read.
    """
    root = path.rstrip("/").rsplit("/", 1)[0]
    if merge_steps(spark, root).get(name, 0) % 2:
        path = _copy(root, name)
    return _read(spark, path, table_schema(name))


def _copy(root: str, name: str) -> str:
    return f"{root}/_merging/{name}"


def merge_steps(spark: SparkSession, root: str) -> dict[str, int]:
    """Steps logged for each table: odd while a complete copy isn't in its place yet."""
    log = _read(spark, f"{root}/_merging/log", StructType([StructField("name", StringType()), StructField("step", LongType())]))
    return {row.name: row.step for row in log.groupBy("name").agg(F.max("step").alias("step")).collect()}


def _log_step(spark: SparkSession, root: str, name: str) -> None:
    """Log a table's next step, as one row in one file: it is there as a whole or not at all."""
    row = (name, merge_steps(spark, root).get(name, 0) + 1)
    spark.createDataFrame([row], "name string, step long").coalesce(1).write.mode("append").parquet(f"{root}/_merging/log")


def _rewrite(rows: DataFrame, path: str) -> None:
    parts = [c for c in (MONTH, LOAD_ID) if c in rows.columns]
    keys = [c for c in ("session_key", "timestamp") if c in rows.columns]
    overwrite_table(rows.sortWithinPartitions(*parts, *keys), path, partition_by=parts)


def finish_merges(spark: SparkSession, root: str) -> None:
    """Put complete copies that an interrupted merge has left in the place of their tables."""
    for name, step in merge_steps(spark, root).items():
        if step % 2:
            copy = _read(spark, _copy(root, name), table_schema(name))
            _rewrite(copy, f"{root}/{name}")
            _log_step(spark, root, name)
            overwrite_table(copy.limit(0), _copy(root, name))


class Merge(NamedTuple):
    table_name: str
    files_before: int
    files_after: int


def merge_tables(spark: SparkSession, root: str, names: tuple[str, ...] = INGESTED) -> list[Merge]:
    """Merge the files of older micro-batches in the ingested tables under ``root``; rows stay as they are.

    Spark sizes the new files by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``,
    with one for each month at least.  A table that wouldn't get fewer files is
    left alone.
    """
    finish_merges(spark, root)
    tables = {name: read_stream_table(spark, f"{root}/{name}", name) for name in INGESTED}
    loads = {name: {row[0] for row in rows.select(LOAD_ID).distinct().collect()} for name, rows in tables.items()}
    newest: dict[str, str] = {}
    for load in sorted(set().union(*loads.values()) - {MERGED}):
        newest[load.rsplit("-", 1)[0]] = load
    out = []
    for name in names:
        before = len(tables[name].inputFiles())
        if len(loads[name] - set(newest.values())) > 1:
            load = F.when(F.col(LOAD_ID).isin(*newest.values()), F.col(LOAD_ID)).otherwise(MERGED)
            rows = tables[name].withColumn(LOAD_ID, load)
            _rewrite(rows.hint("rebalance", *PARTITIONS[name]), _copy(root, name))
            if len(_read(spark, _copy(root, name), table_schema(name)).inputFiles()) < before:
                _log_step(spark, root, name)
                finish_merges(spark, root)
        out.append(Merge(name, before, len(_read(spark, f"{root}/{name}", table_schema(name)).inputFiles())))
    return out
