"""Table writers.

Batch rebuilds replace a table completely: a *static* overwrite also clears
partitions an earlier run wrote and this run does not (a month that no longer
has rows).  Micro-batches instead overwrite only their own partitions, keyed
by a load id, so a replayed micro-batch replaces itself rather than adding
duplicates.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.functions.timeparse import utc_stamp

MONTH = "event_month"
LOAD_ID = "load_id"
# Granularities of the event tables: partition column, and how much of ``yyyy-MM-ddTHH`` it holds.
PERIODS = {"HOUR": ("event_hour", 13), "DAY": ("event_day", 10), "MONTH": (MONTH, 7), "YEAR": ("event_year", 4)}


def run_stamp(now: _dt.datetime | None = None) -> str:
    """A sortable run stamp without colons, e.g. 20240731T101500."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S")


def new_run_id() -> str:
    return f"{run_stamp()}-{uuid.uuid4().hex[:8]}"


def with_period(df: DataFrame, granularity: str = "MONTH", time_col: str = "timestamp") -> DataFrame:
    """Add the partition column of a granularity: the UTC hour, day, month or year as text; NULL time gives NULL."""
    column, length = PERIODS[granularity]
    stamp = utc_stamp(F.col(time_col))
    text = F.concat_ws("-", F.substring(stamp, 1, 4), F.substring(stamp, 5, 2), F.substring(stamp, 7, 5))
    return df.withColumn(column, F.when(F.col(time_col).isNotNull(), F.left(text, F.lit(length))))


def with_month(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add the UTC month (``yyyy-MM``) partition column; NULL time gives NULL month."""
    return with_period(df, "MONTH", time_col)


def clustered(df: DataFrame, keys: list[str], tiebreak: list[str] | None = None,
              partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows by ``keys`` so files are clustered.

    Sorted files give tight Parquet min/max statistics on the keys, so lookups
    by key skip most row groups.  ``tiebreak`` columns join the range key so a
    single hot key (a probe session owning a tenth of all rows) can be split
    across several tasks and files instead of landing in one.
    """
    order = keys + (tiebreak or [])
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    cluster_by: list[str] | None = None, tiebreak: list[str] | None = None,
                    fmt: str = "parquet") -> None:
    """Replace every row and partition of the table at ``path``.

    The schema and layout are recreated with the data, so a changed layout
    needs no separate drop.
    """
    if cluster_by:
        df = clustered(df, (partition_by or []) + cluster_by, tiebreak)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others are untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )


def write_dead_letters(rejects: DataFrame, folder: str, run_id: str, replace: bool = False) -> str:
    """Write (level, reason, payload) as JSON lines to a new folder for this run; with ``replace``, those of earlier runs go first."""
    letters = rejects.select("level", "reason", "payload")
    if replace:
        letters.limit(0).write.mode("overwrite").json(folder)
    path = f"{folder.rstrip('/')}/run={run_id}"
    letters.write.mode("errorifexists").json(path)
    return path
