"""Rejected events whose damage can be undone without guessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitstar import schemas as S
from visitstar.functions.jsonvalue import as_string, field, json_kind
from visitstar.operators.star import WITH_SESSION_KEY_SQL
from visitstar.operators.validate import (
    BACKLOG_LINES_SQL,
    EVENT_COLUMNS,
    INVALID,
    judge_visits,
    route_elements,
    routed_elements_sql,
    routed_sql,
    visit_elements,
)

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_NUMBERS = ("price", "amount", "quantity")


def _number_in_text(key: str, value: Column) -> Column:
    """The number that a text of a numeric detail holds; all else as it is."""
    if key not in _NUMBERS:
        return value
    text = as_string(value)
    return F.coalesce(F.when(text.rlike(JSON_NUMBER), F.try_parse_json(text)), value)


def _wrapped(element: Column) -> Column:
    """An event that stands outside of its ``event`` key, put inside; all else as it is."""
    bare = json_kind(element).startswith("OBJECT") & field(element, "$.event").isNull()
    for key in ("event_type", "timestamp", "details"):
        bare &= field(element, f"$.{key}").isNotNull()
    return F.when(bare, F.to_variant_object(F.struct(element.alias("event")))).otherwise(element)


def split_with_recovery(lines: DataFrame) -> DataFrame:
    """``split_visits``, with rejected events judged again once their damage is undone.

    Two kinds of damage are undone: an event without the ``event`` key around
    it, and a price, amount or quantity written as text.  ``recovered`` marks
    the events that are valid only then.  Those still invalid keep their first
    reason and their payload.
    """
    elements = visit_elements(judge_visits(lines))
    keep = [c for c in elements.columns if c != "_e"]
    values = [c for c in EVENT_COLUMNS if c != "event_index"]
    first = _computed(route_elements(elements.withColumn("_raw", F.col("_e"))))
    rejected = F.when(F.col("route") == INVALID, F.col("_raw"))
    again = first.select(*keep, F.struct(*values).alias("_first"), _wrapped(rejected).alias("_e"))
    second = _computed(route_elements(_computed(again), detail=_number_in_text))
    recovered = F.coalesce(F.col("route").isin(*S.EVENT_TYPES), F.lit(False))
    best = [F.when(recovered, F.col(c)).otherwise(F.col(f"_first.{c}")).alias(c) for c in values]
    return second.select(*keep, recovered.alias("recovered"), *best)


def _computed(df: DataFrame) -> DataFrame:
    """The same rows through a generator, which keeps Spark from putting the columns' long expressions into each later use of them."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---

def _number_in_text_sql(element: str, key: str) -> str:
    path = f"'$.event.details.{key}'"
    text = f"json_extract_string({element}, {path})"
    return (f"CASE WHEN json_type({element}, {path}) = 'VARCHAR' AND regexp_full_match({text}, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN json_merge_patch({element}, '{{\"event\":{{\"details\":{{\"{key}\":' || {text} || '}}}}}}') ELSE {element} END")


_WRAPPED_SQL = """CASE WHEN json_type(el) = 'OBJECT' AND json_type(el, '$.event') IS NULL AND json_type(el, '$.event_type') IS NOT NULL
    AND json_type(el, '$.timestamp') IS NOT NULL AND json_type(el, '$.details') IS NOT NULL THEN json_object('event', el) ELSE el END"""

RECOVER_EVENTS_SQL = f"""
WITH w AS (SELECT source_file, line_no, event_index, {_WRAPPED_SQL} AS el FROM ({routed_sql(BACKLOG_LINES_SQL)}) WHERE route = 'invalid'),
p AS (SELECT * REPLACE ({_number_in_text_sql('el', 'price')} AS el) FROM w),
a AS (SELECT * REPLACE ({_number_in_text_sql('el', 'amount')} AS el) FROM p),
q AS (SELECT * REPLACE ({_number_in_text_sql('el', 'quantity')} AS el) FROM a)
SELECT r.source_file, r.line_no, r.event_index, k.session_key, r.route
FROM ({routed_elements_sql('SELECT * FROM q')}) r JOIN ({WITH_SESSION_KEY_SQL}) k USING (source_file, line_no)
WHERE r.route <> 'invalid'
"""
