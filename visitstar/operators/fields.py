"""Which fields JSON lines hold, and which types of value: a look at the data before its schema is inferred."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.functions.jsonvalue import parse_json_object
from visitstar.operators.validate import last_key_wins

TIME = re.compile(r"(\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):\d{2}:\d{2})(?:\.\d+)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?", re.ASCII)


def is_time(text: str) -> bool:
    found = TIME.fullmatch(text)
    try:
        return bool(found and datetime.fromisoformat(found[1]))
    except ValueError:
        return False


def type_of(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "integer" if value == value and abs(value) != float("inf") and value == int(value) else "number"
    if isinstance(value, str):
        return "time" if is_time(value) else "string"
    return "object" if isinstance(value, dict) else "array"


def count_fields(document: dict, counts: Counter) -> None:
    """Count every value below ``document`` by its path and type, however deep."""
    below = [("", document)]
    while below:
        path, value = below.pop()
        inner = ((f"{path}.{key}" if path else key, v) for key, v in value.items()) if isinstance(value, dict) else ((f"{path}[]", v) for v in value)
        for place, v in inner:
            counts[place, kind := type_of(v)] += 1
            if kind in ("object", "array"):
                below.append((place, v))


def field_types(lines: DataFrame) -> DataFrame:
    """``path, type, occurrences`` over all lines that are one JSON object.

    Keys in a path are joined by ``.``, and ``[]`` stands for the elements of an
    array.  Keys are compared exactly; of repeated keys in an object the last
    counts.  Every task counts its own lines, so that little is shuffled.  The
    depth of a value is open, which column expressions can't follow in one
    pass; so a small Python function walks each document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for line in batch.column("line").to_pylist():
                count_fields(json.loads(line), counts)
        rows = [(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in counts.items()]
        yield pa.record_batch([pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))], ["path", "type", "n"])

    last_key_wins(lines.sparkSession)
    objects = lines.where(parse_json_object(F.col("line")).isNotNull()).select("line")
    return objects.mapInArrow(run, "path string, type string, n bigint").groupBy("path", "type").agg(F.sum("n").alias("occurrences"))
