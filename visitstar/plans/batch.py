"""Batch rebuilds of the lake, the star tables and the dead letters.

``run_batch`` parses every backlog line once: the split (verdicts plus typed,
routed events, no VARIANT) is written as a staged table in the run's folder,
which cuts the lineage and lets the five outputs each scan only the columns
they need instead of parsing the JSON five times.  Star tables are replaced
with a static overwrite, so a rerun leaves no row or month partition of an
earlier run behind.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitstar import schemas as S
from visitstar.functions.text import decode_utf8, payload_text
from visitstar.operators import lake as L
from visitstar.operators import star as ST
from visitstar.operators import validate as V
from visitstar.operators.validate import split_visits
from visitstar.sinks.catalog import drop_tables, offer_table
from visitstar.sinks.tables import MONTH, PERIODS, new_run_id, overwrite_table, with_period, write_dead_letters

EVENT_TABLES = ("pageview_events", "addtocart_events", "purchase_events")
SESSION_CLUSTER = ["session_id", "user_id"]
EVENT_CLUSTER = ["session_key"]


@dataclass
class BatchOutputs:
    """Where one rebuild wrote its outputs; ``counts`` reads them back."""

    root: str
    run_id: str
    tables: dict[str, str] = field(default_factory=dict)
    fmt: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)

    def record(self, name: str, path: str, schema: StructType, fmt: str = "parquet") -> None:
        self.tables[name] = path
        self.schemas[name] = schema
        self.fmt[name] = fmt

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read one output back; the explicit schema lets an empty table be read."""
        reader = spark.read.schema(self.schemas[name]) if name in self.schemas else spark.read
        if self.fmt.get(name) == "json":
            return reader.json(self.tables[name])
        return reader.parquet(self.tables[name])

    def create_views(self, spark: SparkSession, prefix: str = "") -> None:
        """Make every output a view of the session, named ``prefix`` plus its name, for use in SQL."""
        for name in self.tables:
            self.read(spark, name).createOrReplaceTempView(prefix + name)

    def offer(self, spark: SparkSession, schema: str, recreate: bool = False) -> None:
        """Give every table the lasting name ``<schema>.<output>`` in the session's catalog, for use in SQL.

        After a rebuild this shows the new rows under the old names.  With
        ``recreate`` the names are dropped first, with all that was set on them.
        """
        names = {name: f"{schema}.{name}" for name in self.tables if name in self.schemas and self.fmt[name] == "parquet"}
        if recreate:
            drop_tables(spark, list(names.values()))
        for name, offered in names.items():
            offer_table(spark, offered, self.tables[name], self.schemas[name])

    def counts(self, spark: SparkSession) -> DataFrame:
        """(output, rows) for every output, as read back; an empty output counts 0."""
        return row_counts({name: self.read(spark, name) for name in self.tables})


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(output, rows) with one row per named frame, 0 for an empty one.

    Each count is a global aggregate (always one row); Parquet answers it
    from file footers without reading the data.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, df in frames.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


def write_event_table(df: DataFrame, path: str, cluster_by: list[str], granularity: str = "MONTH") -> StructType:
    """Write an event table partitioned by UTC month (or another granularity) and clustered by key, then time.

    Returns the stored schema (the partition column included).
    """
    rows = with_period(df, granularity)
    overwrite_table(rows, path, partition_by=[PERIODS[granularity][0]], cluster_by=cluster_by, tiebreak=["timestamp"])
    return rows.schema


STAGE_PART = "_part"
# Staged partitions: one per event route, visit rejects, and accepted visits without events.
REJECT_PART = "visit_reject"
_EMPTY_PART = "no_events"
ROUTE_OF = {"pageview_events": S.PAGE_VIEW, "addtocart_events": S.ADD_TO_CART, "purchase_events": S.PURCHASE}


def part(split: DataFrame, *parts: str) -> DataFrame:
    """The staged rows of some partitions only (Spark lists just those folders)."""
    if STAGE_PART not in split.columns:
        return split
    return split.where(F.col(STAGE_PART).isin(*parts))


def write_star(split: DataFrame, root: str, outputs: BatchOutputs, granularity: str = "MONTH") -> None:
    """Write the four star tables cut from a (staged) split."""
    path = f"{root}/sessions"
    rows = ST.sessions(split)
    overwrite_table(rows, path, cluster_by=SESSION_CLUSTER, tiebreak=["geolocation", "user_agent"])
    outputs.record("sessions", path, rows.schema)
    write_event_tables(split, root, outputs, granularity)


def write_event_tables(split: DataFrame, root: str, outputs: BatchOutputs, granularity: str = "MONTH") -> None:
    for name in EVENT_TABLES:
        path = f"{root}/{name}"
        rows = ST.STAR_BUILDERS[name](part(split, ROUTE_OF[name]))
        outputs.record(name, path, write_event_table(rows, path, EVENT_CLUSTER, granularity))


def stage_split(spark: SparkSession, lines: DataFrame, root: str,
                prior_reason: Column | None = None, visit_payload: Column | None = None) -> DataFrame:
    """Parse once and write the split to a staging folder; return it read back.

    Every run stages in the same folder under ``root``, so the copy of an
    earlier run is replaced.

    The staged table is partitioned by the output each row feeds (an event
    route, a visit reject, or an accepted visit without events), so each event
    table later reads only its own partition.
    """
    split = split_visits(lines, prior_reason=prior_reason)
    if visit_payload is not None:
        split = split.withColumn("line", F.coalesce(F.col("line"), visit_payload))
    return staged(spark, split, root)


def staged(spark: SparkSession, split: DataFrame, root: str) -> DataFrame:
    """Write a split to the staging folder of ``root`` and read it back."""
    path = f"{root}/_staged"
    # Only rejected visits need their text later (as dead-letter payload).
    others = [c for c in split.columns if c != "line"]
    feeds = (
        F.when(F.col("reason").isNotNull(), F.lit(REJECT_PART))
        .when(F.col("route").isNull(), F.lit(_EMPTY_PART))
        .otherwise(F.col("route"))
    )
    rows = split.select(*others, F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
                        feeds.alias(STAGE_PART))
    overwrite_table(rows, path, partition_by=[STAGE_PART])
    return spark.read.schema(rows.schema).parquet(path)


def run_batch(spark: SparkSession, lines: DataFrame, root: str, run_id: str | None = None,
              prior_reason: Column | None = None, visit_payload: Column | None = None,
              granularity: str = "MONTH", schema: str | None = None, recreate: bool = False,
              replace_letters: bool = False) -> BatchOutputs:
    """Rebuild lake, star tables and dead letters from visit lines.

    ``granularity`` sets the partitions of the event tables.  With ``schema``
    the tables get lasting names in that schema of the catalog; ``recreate``
    drops tables of these names first.  Dead letters of earlier runs stay
    beside the new ones unless ``replace_letters`` is set.

    ``lines`` has (source_file, line_no, line).  ``prior_reason`` marks rows
    rejected before parsing (text that was not UTF-8) and ``visit_payload``
    gives their dead-letter payload.
    """
    run_id = run_id or new_run_id()
    out = BatchOutputs(root=root, run_id=run_id)
    lake_path = f"{root}/lake"
    lake = L.load_lake_typed(lines.where(F.col("line").isNotNull()))
    overwrite_table(lake, lake_path)
    out.record("lake", lake_path, lake.schema)
    split = stage_split(spark, lines, root, prior_reason, visit_payload)
    write_star(split, root, out, granularity)
    letters = ST.dead_letters(part(split, REJECT_PART, "invalid"))
    path = write_dead_letters(letters, f"{root}/dead_letters", run_id, replace_letters)
    out.record("dead_letters", path, S.DEAD_LETTERS, fmt="json")
    if schema:
        out.offer(spark, schema, recreate)
    return out


def star_partitions(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write the event tables as the batch rebuild does and count rows per stored month."""
    out = BatchOutputs(root=root, run_id=new_run_id())
    split = stage_split(spark, lines, root)
    write_event_tables(split, root, out)
    parts = [
        out.read(spark, name).select(F.lit(name).alias("table_name"), F.col(MONTH).cast("string").alias("month"))
        for name in EVENT_TABLES
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("table_name", "month").agg(F.count(F.lit(1)).alias("rows"))


def run_elt(spark: SparkSession, lines: DataFrame, root: str) -> BatchOutputs:
    """SQL-style rebuild: lake with an inferred schema, then SHA-1 star tables.

    Lines that are not one JSON object are skipped; nothing else is
    validated and there are no dead letters.  The star statements read the
    visits with the fixed schema, because inferred types vary between loads;
    that typed copy is parsed once and staged in the run folder, so the four
    tables do not parse the JSON again.
    """
    out = BatchOutputs(root=root, run_id=new_run_id())
    lake_path = f"{root}/lake"
    lake = L.load_lake_inferred(lines)
    overwrite_table(lake, lake_path)
    out.record("lake", lake_path, lake.schema)
    staged_path = f"{root}/_staged"
    overwrite_table(L.load_lake_typed(lines), staged_path)
    typed = spark.read.schema(S.VISIT).parquet(staged_path)
    path = f"{root}/sessions"
    rows = L.elt_sessions(typed)
    overwrite_table(rows, path, cluster_by=SESSION_CLUSTER)
    out.record("sessions", path, rows.schema)
    for name, build in L.ELT_BUILDERS.items():
        path = f"{root}/{name}"
        out.record(name, path, write_event_table(build(typed), path, L.ELT_CLUSTER))
    return out


def archive_lines(archive: DataFrame, data: str = "data", source: str = "source_file") -> DataFrame:
    """Archived raw messages as visit lines; bytes that are not UTF-8 keep NULL text."""
    return archive.select(
        F.col(source).alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        decode_utf8(F.col(data)).alias("line"),
        payload_text(F.col(data)).alias("_payload"),
    )


def rebuild_from_archive(spark: SparkSession, backlog: DataFrame, archive: DataFrame,
                         root: str) -> BatchOutputs:
    """Rebuild every batch output from the backlog and the stream's raw archive.

    ``archive`` has (source_file, data BINARY).  Both inputs are read
    separately and combined; archived messages that are not valid UTF-8 are
    visit rejects with reason ``bad_encoding``.
    """
    lines = backlog.select("source_file", "line_no", "line", F.lit(None).cast("string").alias("_payload"))
    combined = lines.unionByName(archive_lines(archive))
    prior = F.when(F.col("line").isNull() & F.col("_payload").isNotNull(), F.lit(S.BAD_ENCODING))
    return run_batch(spark, combined, root, prior_reason=prior, visit_payload=F.col("_payload"))


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---

RUN_BATCH_SQL = V.split_counts_sql(V.BACKLOG_LINES_SQL, with_lake=True)

REBUILD_FROM_ARCHIVE_SQL = V.split_counts_sql(f"{V.BACKLOG_LINES_SQL} UNION ALL {V.MESSAGE_LINES_SQL}", with_lake=True)

STAR_PARTITIONS_SQL = f"""
SELECT CASE route WHEN 'page_view' THEN 'pageview_events' WHEN 'add_item_to_cart' THEN 'addtocart_events'
                  ELSE 'purchase_events' END AS table_name,
       strftime(timezone('UTC', event_time), '%Y-%m') AS month, count(*) AS rows
FROM ({V.routed_sql(V.BACKLOG_LINES_SQL)}) WHERE route <> 'invalid'
GROUP BY 1, 2
"""

RUN_ELT_SQL = """
WITH l AS (SELECT line FROM visit_lines
           WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END),
e AS (SELECT unnest(json_extract(line, '$.events[*]')) AS el FROM l WHERE json_type(line, '$.events') = 'ARRAY'),
t AS (SELECT CASE WHEN json_type(el, '$.event.event_type') = 'VARCHAR'
                  THEN json_extract_string(el, '$.event.event_type') END AS et FROM e)
SELECT 'lake' AS output, count(*) AS rows FROM l
UNION ALL SELECT 'sessions', count(*) FROM l
UNION ALL SELECT 'pageview_events', count(*) FROM t WHERE et = 'page_view'
UNION ALL SELECT 'addtocart_events', count(*) FROM t WHERE et = 'add_item_to_cart'
UNION ALL SELECT 'purchase_events', count(*) FROM t WHERE et = 'purchase'
"""
