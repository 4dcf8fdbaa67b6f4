"""Typed access to JSON documents held as Spark VARIANT values.

``from_json`` cannot tell an absent key from an explicit ``null`` and quietly
turns numbers into strings, so validation works on ``try_parse_json``
instead.  A missing key gives SQL NULL, a JSON ``null`` gives a VARIANT null,
and ``schema_of_variant`` names the JSON type of any value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that schema_of_variant gives to whole numbers parsed from JSON.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Names for any JSON number; decimals show up as DECIMAL(p,s).
NUMBER_KINDS = INTEGER_KINDS + ("FLOAT", "DOUBLE")

# An object, then a single value and the end of an array around both.
_CLOSES_ARRAY = r"\}\s*,[^{}\[\]]*\]"
# The first character of an object, after the white space that JSON knows.
_OPENS_OBJECT = r"^[ \t\r\n]*\{"


def parse_json_object(text: Column) -> Column:
    """VARIANT of the text when it is exactly one JSON object, else NULL.

    The parser ignores what follows a complete value, so the text is read as
    the first of two array elements: only then is the second one found, and
    neither a second document nor any other text hides behind the first.  A
    text that closes this array itself, as in ``{},0]{}``, is no value of an
    object and is caught by that.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    first = field(pair, "$[0]")
    alone = (F.try_variant_get(pair, "$[1]", "string") == "0") & field(pair, "$[2]").isNull()
    inside = F.when(text.rlike(_CLOSES_ARRAY), F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()).otherwise(True)
    return F.when(text.rlike(_OPENS_OBJECT) & alone & inside, first)


def field(v: Column, path: str) -> Column:
    """Value at a JSON path as VARIANT: NULL when absent, variant null when null."""
    return F.try_variant_get(v, path, "variant")


def json_kind(v: Column) -> Column:
    """JSON type name of a VARIANT value: STRING, BIGINT, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(json_kind(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(json_kind(v).isin(*INTEGER_KINDS), F.lit(False))


def is_number(v: Column) -> Column:
    kind = json_kind(v)
    return F.coalesce(kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL"), F.lit(False))


def as_string(v: Column) -> Column:
    """The text of a JSON string; NULL for anything else."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_integer(v: Column) -> Column:
    """A JSON whole number as BIGINT; NULL for anything else."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_double(v: Column) -> Column:
    """A JSON number as DOUBLE; NULL for anything else."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_array(v: Column) -> Column:
    """A JSON array as ARRAY<VARIANT>; NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")
