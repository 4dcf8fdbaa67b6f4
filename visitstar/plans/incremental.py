"""Loading only what is new: backlog files that no earlier run has loaded.

Every run that finds new files is one numbered *load*.  It writes its rows
under its own number in each table, then its part of the ledger, and last a
single row that commits the load.  Only committed loads are ever read.  After a
stop at any point, the next run takes the same number again and replaces what
the stopped run had written, so that no file is lost or loaded twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from visitstar import schemas as S
from visitstar.operators import star as ST
from visitstar.operators.recovery import split_with_recovery
from visitstar.operators.validate import INVALID
from visitstar.plans.batch import EVENT_CLUSTER, EVENT_TABLES, REJECT_PART, ROUTE_OF, SESSION_CLUSTER, part, stage_split, staged
from visitstar.sinks.tables import MONTH, overwrite_table, with_month

LOAD = "load"
RECOVERED = 0  # the load that holds recovered events; the first load of files has number 1
COUNTS = ("lines", "sessions", "pageviews", "cart_adds", "purchases", "dead_letters")
LEDGER = StructType([StructField("source_file", StringType()), *[StructField(c, LongType()) for c in COUNTS]])
COMMITS = StructType([StructField("files", LongType())])


@dataclass
class LoadedTables:
    """The tables under ``root`` that grow load by load."""

    spark: SparkSession
    root: str

    def _schema(self, name: str) -> StructType:
        known = {**S.STAR_TABLES, "dead_letters": S.DEAD_LETTERS, "ledger": LEDGER, "commits": COMMITS}
        months = [StructField(MONTH, StringType())] if name in EVENT_TABLES else []
        return StructType([*known[name].fields, StructField(LOAD, LongType()), *months])

    def _all(self, name: str) -> DataFrame:
        try:
            return self.spark.read.schema(self._schema(name)).parquet(f"{self.root}/{name}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], self._schema(name))
            raise

    def last_load(self) -> int:
        """The number of the last committed load, 0 before the first."""
        return self._all("commits").agg(F.coalesce(F.max(LOAD), F.lit(0))).first()[0]

    def read(self, name: str) -> DataFrame:
        """Rows of all committed loads: a star table, ``dead_letters`` or the ``ledger``."""
        return self._all(name).where(F.col(LOAD) <= self.last_load())


def file_counts(split: DataFrame) -> DataFrame:
    """The ledger's row for each source file of a split."""
    first = F.col("event_index").isNull() | (F.col("event_index") == 0)
    accepted = F.col("reason").isNull()
    routed = lambda name: F.count_if(F.coalesce(F.col("route") == ROUTE_OF.get(name, name), F.lit(False)))
    return split.groupBy("source_file").agg(
        F.count_if(first).alias("lines"), F.count_if(first & accepted).alias("sessions"),
        routed("pageview_events").alias("pageviews"), routed("addtocart_events").alias("cart_adds"),
        routed("purchase_events").alias("purchases"), (F.count_if(~accepted) + routed(INVALID)).alias("dead_letters"))


def run_incremental(spark: SparkSession, lines: DataFrame, root: str) -> LoadedTables:
    """Append the star rows and dead letters of those files in ``lines`` that no earlier run has loaded.

    A ``source_file`` stands for one complete file.  Without new files nothing
    is written.  One run at a time may load into ``root``.
    """
    out = LoadedTables(spark, root)
    new = lines.join(out.read("ledger").select("source_file"), "source_file", "left_anti")
    if new.isEmpty():
        return out
    load = out.last_load() + 1
    split = stage_split(spark, new, root)
    overwrite_table(ST.sessions(split), f"{root}/sessions/{LOAD}={load}", cluster_by=SESSION_CLUSTER, tiebreak=["geolocation", "user_agent"])
    for name in EVENT_TABLES:
        rows = with_month(ST.STAR_BUILDERS[name](part(split, ROUTE_OF[name])))
        overwrite_table(rows, f"{root}/{name}/{LOAD}={load}", partition_by=[MONTH], cluster_by=EVENT_CLUSTER, tiebreak=["timestamp"])
    overwrite_table(ST.dead_letters(part(split, REJECT_PART, INVALID)), f"{root}/dead_letters/{LOAD}={load}")
    overwrite_table(file_counts(split), f"{root}/ledger/{LOAD}={load}")
    # One row in one file: it is there as a whole or not at all.
    files = out._all("ledger").where(F.col(LOAD) == load).agg(F.count("*").alias("files"))
    overwrite_table(files.coalesce(1), f"{root}/commits/{LOAD}={load}")
    return out


def new_visit_files(spark: SparkSession, pattern: str, root: str) -> list[str]:
    """Paths of the JSON-lines files that match ``pattern`` and aren't loaded into ``root`` yet; no file is opened for this."""
    found = spark.read.format("binaryFile").load(pattern).select(F.col("path").alias("source_file"))
    return [row.source_file for row in found.join(LoadedTables(spark, root).read("ledger"), "source_file", "left_anti").select("source_file").collect()]


def recover_events(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Bring rejected events whose damage can be undone into the star tables, and leave the others as dead letters.

    ``lines`` holds all files that are loaded into ``root`` (others are left
    alone).  Recovered events are a load of their own, which every run of this
    job replaces; so none is added twice, and a run that stopped is repeated.
    Returns the recovered events.
    """
    loaded = LoadedTables(spark, root)
    ledger = loaded.read("ledger").select("source_file", LOAD)
    absent = ledger.join(lines.select("source_file"), "source_file", "left_anti").select("source_file").head(1)
    if absent:
        raise ValueError(f"the dead letters of {absent[0].source_file} would be lost: its lines are not given")
    split = staged(spark, split_with_recovery(lines.join(ledger, "source_file")), root)
    recovered = part(split, *ROUTE_OF.values()).where("recovered")
    for name in EVENT_TABLES:
        rows = with_month(ST.STAR_BUILDERS[name](recovered))
        overwrite_table(rows, f"{root}/{name}/{LOAD}={RECOVERED}", partition_by=[MONTH], cluster_by=EVENT_CLUSTER, tiebreak=["timestamp"])
    overwrite_table(ST.dead_letters(part(split, REJECT_PART, INVALID), keep=(LOAD,)), f"{root}/dead_letters", partition_by=[LOAD])
    return recovered.select("source_file", "line_no", "event_index", "session_key", "route")
