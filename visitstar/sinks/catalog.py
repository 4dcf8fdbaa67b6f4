"""Stored tables under names in the session's catalog, so that SQL can use them.

A name lasts as long as the catalog: with a metastore for good, without one
until the session ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitstar.sinks.tables import PERIODS, clustered, with_period


def quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def offer_table(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> None:
    """Offer the Parquet table at ``path`` as ``<schema>.<table>``; the files stay where they are.

    Offering a table again, after a rebuild or from another path, shows the
    new rows only.  ``schema`` is needed where the table may be empty.
    """
    schema = schema or spark.read.parquet(path).schema
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(name.rsplit('.', 1)[0])}")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} holds rows of its own; drop it before its name is given to other files")
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")  # the name only: an external table keeps its files
    periods = [column for column, _ in PERIODS.values() if column in schema.names]
    layout = f"PARTITIONED BY ({', '.join(periods)})" if periods else ""
    spark.sql(f"CREATE TABLE {quoted(name)} ({schema.toDDL()}) USING parquet {layout} LOCATION {text(path)}")
    if periods:
        spark.catalog.recoverPartitions(name)


def drop_tables(spark: SparkSession, names: list[str]) -> None:
    """Drop tables by name, with the rows of those that the catalog manages; absent ones are no error."""
    for name in names:
        if spark.catalog.databaseExists(quoted(name.rsplit(".", 1)[0])):
            spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")


def create_event_table(df: DataFrame, name: str, granularity: str = "MONTH", cluster_by: tuple[str, ...] = ("session_key",)) -> None:
    """Create a table managed by the catalog, partitioned by the hour, day, month or year of ``timestamp`` in UTC."""
    column = PERIODS[granularity][0]
    rows = clustered(with_period(df, granularity), [column, *cluster_by], ["timestamp"])
    rows.write.format("parquet").partitionBy(column).saveAsTable(name)


def recreate_event_tables(spark: SparkSession, tables: dict[str, DataFrame], granularity: str = "MONTH") -> None:
    """Drop the tables of these names, if there are any, and create them anew from the given rows.

    Replacing rows keeps a table's partition column; this changes it.  The
    rows must not come from the dropped tables themselves.
    """
    drop_tables(spark, list(tables))
    for name, rows in tables.items():
        create_event_table(rows, name, granularity)
