"""Column helpers for schemaless JSON text, built only from Spark built-ins.

Events are parsed into maps of their members, as texts or as variants: a variant
keeps each value's JSON type and digits, and the maps keep repeated keys in order,
so the last value of a repeated key can be found.  Lookups go through the map's keys
and values reversed, where ``array_position`` finds the last occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_SCHEMA = "map<string,variant>"
#: A member whose value is an integer of more digits than a variant holds exactly.
LONG_INTEGER = ":[ \\t\\r\\n]*-?[0-9]{39}"
#: A member's text as written that a variant may give differently: objects, arrays, fractions, exponents and the like.
REWRITTEN = r"[\[{]|-0\z|-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)\z|[+-]?(?:INF|Infinity|NaN)\z"
#: Integers of more digits than a variant holds exactly.
LONG_DIGITS = r"^-?[0-9]{39,}\z"
#: Lists and objects that read the same from their text as written and from a variant.
PLAIN_LIST = r"^\[(?:(?:0|[1-9][0-9]{0,17})(?:,(?:0|[1-9][0-9]{0,17}))*)?\]\z"
PLAIN_OBJECT = r"(?s)^\{(?!.*(?:[0-9][eE][-+0-9]|NaN|INF|Infinity))"


def plain_text(below: int | None = None) -> str:
    """Pattern of member texts that are the same for any JSON type and need no escapes, of fewer than ``below`` characters."""
    length = "*" if below is None else f"{{0,{below - 1}}}"
    return rf'^(?!{REWRITTEN})[^"\\\x00-\x1f]{length}\z'


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, optionally padded by white space.

    ``json_object_keys`` accepts only objects; wrapping the text in an array
    with a second item makes any trailing text a parse error.  Single-quoted
    keys and strings are accepted, unquoted keys are not.  Never null.
    """
    return F.coalesce(F.json_object_keys(text).isNotNull() & is_one_value(text), F.lit(False))


def is_one_value(text: Column) -> Column:
    """True when ``text`` is one JSON value with nothing behind it; NULL or false otherwise."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2


def parse_fields(text: Column) -> Column:
    """Top-level members of a JSON object as ``map<string, variant>`` (repeats kept)."""
    return F.from_json(text, FIELDS_SCHEMA)


def long_number_texts(text: Column) -> Column:
    """Value texts of a JSON object, last first, when it holds an integer too long for a variant; else NULL.

    They keep every digit, which the variant of such a number does not.
    """
    return F.when(F.regexp_like(text, F.lit(LONG_INTEGER)), last_values(F.from_json(text, "map<string,string>")))


def last_keys(fields: Column) -> Column:
    """Keys of a parsed object, last first."""
    return F.reverse(F.map_keys(fields))


def last_values(fields: Column) -> Column:
    """Values of a parsed object, last first, aligned with :func:`last_keys`."""
    return F.reverse(F.map_values(fields))


def lookup(keys_rev: Column, values_rev: Column, name: Column) -> Column:
    """Value of member ``name``, the last one when the key repeats; SQL NULL when absent."""
    return F.get(values_rev, F.array_position(keys_rev, name) - 1)


def member(fields: Column, name: Column) -> Column:
    """Last value of ``name`` in a parsed object (the parse is referenced once)."""
    matches = F.filter(F.map_entries(fields), lambda e: e["key"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def json_kind(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, object, array or null.

    SQL NULL (a missing member) stays NULL.
    """
    return kind_of_schema(F.schema_of_variant(v))


def kind_of_schema(t: Column) -> Column:
    """The same from the schema text of a variant."""
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def variant_text(v: Column) -> Column:
    """A value as text: a string's own text, JSON text for everything else; JSON null gives NULL."""
    return v.cast("string")


def json_quote(s: Column) -> Column:
    """``s`` as a JSON string literal (quoted and escaped); NULL stays NULL."""
    return F.when(s.isNotNull(), quoted(s))


def quoted(s: Column) -> Column:
    """The same for text that is never NULL."""
    return F.btrim(F.to_json(F.array(s)), F.lit("[]"))


def variant_json(v: Column) -> Column:
    """Compact JSON text of a variant; object keys come out in code point order."""
    return F.to_json(v)
