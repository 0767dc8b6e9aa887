"""Field conversions of a reshaping rule, one per type tag.

Each conversion takes the source value as a variant Column (SQL NULL when the
member is missing, a variant null for JSON null) together with its JSON kind
and text (see :func:`trackshape.functions.json.json_kind`), and returns a
:class:`Converted` pair: the converted value as JSON text (NULL when the target
is left out) and a ``rejected`` flag for values the conversion cannot accept.
All of them are plain Spark expressions, usable in ``select`` and inside
higher-order functions alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackshape.functions import json as J
from trackshape.settings import DEFAULT_OPTIONS, ReshapeOptions

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"
#: Integers that are their own JSON text and fit 64 bits.
PLAIN_INTEGER = r"^(?:0|[1-9][0-9]{0,17})\z"
LOCAL_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
#: First and last instant whose date has a year from 1 to 9999 in every time zone.
FIRST_MS, LAST_MS = -62_135_510_400_000, 253_402_214_400_000


@dataclass
class Converted:
    """A converted value as JSON text, and whether the source value was rejected."""

    json: Column
    rejected: Column


@dataclass
class Value:
    """A source value: variant, JSON kind and text (see module docstring)."""

    v: Column
    kind: Column
    text: Column

    @staticmethod
    def of(v: Column) -> "Value":
        return Value(v, J.json_kind(v), J.variant_text(v))




# ---------------------------------------------------------------- strings


def cast_string(x: Value) -> Column:
    """Any JSON value as text; JSON null and a missing member give NULL."""
    return x.text


def truncate_string(s: Column, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    """Cut text of ``truncate_at`` or more code points to its first ``truncate_to``."""
    return F.when(F.length(s) >= opts.truncate_at, F.substring(s, 1, opts.truncate_to)).otherwise(s)


def convert_string(x: Value, truncate: bool = True, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Converted:
    s = cast_string(x)
    if truncate:
        s = truncate_string(s, opts)
    return Converted(J.json_quote(s), F.lit(False))


# ---------------------------------------------------------------- numbers


def is_empty_number(x: Value) -> Column:
    """Missing, JSON null, ``''``, ``'null'`` and ``'NULL'``: no number, and not an error."""
    return x.v.isNull() | (x.kind == "null") | ((x.kind == "string") & x.text.isin("", "null", "NULL"))


def integer_value(x: Value) -> Column:
    """Integer of a number or numeric text, truncated toward zero, as DECIMAL(38,0).

    Text must be an optional minus sign and digits, optionally with a
    fraction.  Booleans, objects, arrays, other text, empty values and values
    of more than 38 integer digits give NULL (see :func:`number_rejected`).
    """
    plain = F.regexp_like(x.text, F.lit(PLAIN_DECIMAL))
    from_plain = F.regexp_extract(x.text, r"^(-?[0-9]+)", 1).try_cast("decimal(38,0)")
    # Exponent notation only appears for JSON numbers too long for a decimal.
    as_double = x.text.try_cast("double")
    from_exponent = F.coalesce(
        as_double.try_cast("bigint").cast("decimal(38,0)"), as_double.try_cast("decimal(38,0)")
    )
    return (
        F.when(x.kind.isin("string", "number") & plain, from_plain)
        .when(x.kind == "number", from_exponent)
    ).cast("decimal(38,0)")


def number_rejected(x: Value, value: Column) -> Column:
    """A value that is present and not empty but gives no integer."""
    return ~is_empty_number(x) & value.isNull()


def cast_number(x: Value) -> Converted:
    value = integer_value(x)
    return Converted(value.cast("string"), number_rejected(x, value))


# ---------------------------------------------------------------- booleans

TRUE_TEXT = ("1", "Y", "T", "y", "t")
FALSE_TEXT = ("0", "N", "F", "n", "f", "", "null", "NULL")
INTEGER_PART_ONE = r"^1(\.[0-9]*)?$"


def boolean_value(x: Value) -> Column:
    """Boolean of a value; NULL only when the value is rejected.

    JSON true and false; a number is true only when its integer part is 1;
    text ``true``/``false`` in any case, ``1``/``Y``/``T`` and ``0``/``N``/``F``/``''``/``null``/``NULL``.
    Missing and JSON null give false.  Any other text, objects and arrays are rejected.
    """
    lower = F.lower(x.text)
    return (
        F.when(x.v.isNull() | (x.kind == "null"), F.lit(False))
        .when(x.kind == "boolean", x.text == "true")
        .when(x.kind == "number", F.regexp_like(x.text, F.lit(INTEGER_PART_ONE)))
        .when((x.kind == "string") & ((lower == "true") | x.text.isin(*TRUE_TEXT)), F.lit(True))
        .when((x.kind == "string") & ((lower == "false") | x.text.isin(*FALSE_TEXT)), F.lit(False))
    )


def boolean_json(value: Column) -> Column:
    return F.when(value, "true").when(~value, "false")


def cast_boolean(x: Value) -> Converted:
    value = boolean_value(x)
    return Converted(boolean_json(value), value.isNull())


# ---------------------------------------------------------------- zone and time


def zone_offset(opts: ReshapeOptions = DEFAULT_OPTIONS) -> Converted:
    """The constant zone offset in hours, whatever the source holds."""
    return Converted(F.lit(str(opts.zone_hours)), F.lit(False))


def format_epoch_ms(wall_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of a wall-clock epoch in milliseconds, free of the session zone."""
    # Text leaves out zeros at the end of a fraction; a microsecond more keeps them in place, and is then cut off.
    start = F.lit("1970-01-01 00:00:00.000001").cast("timestamp_ntz")
    return F.substring(F.timestamp_add("MILLISECOND", wall_ms, start).cast("string"), 1, 23)


def local_text_to_epoch_ms(text: Column, zone_ms: int) -> Column:
    """Epoch milliseconds of ``yyyy-MM-dd HH:mm:ss`` wall-clock text in a fixed-offset zone."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, LOCAL_DATETIME, i).try_cast("int")

    ntz = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    since_epoch = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
    return F.when(F.regexp_like(text, F.lit(LOCAL_DATETIME)), since_epoch - F.lit(zone_ms))


def within_years(ms: Column) -> Column:
    """``ms`` where it is a date of the years 1 to 9999, else NULL."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def event_instant_ms(x: Value, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    """Instant of a client time, in epoch ms; NULL when the value is not a time.

    A JSON number or digit-only text is epoch milliseconds; ``yyyy-MM-dd
    HH:mm:ss`` text is wall-clock time in the output zone.  Times outside the
    years 1 to 9999 are no times.
    """
    return within_years(
        F.when(x.kind == "number", integer_value(x).try_cast("bigint"))
        .when((x.kind == "string") & F.regexp_like(x.text, F.lit(DIGITS)), x.text.try_cast("bigint"))
        .when(x.kind == "string", local_text_to_epoch_ms(x.text, opts.zone_ms))
    )


def format_event_time(x: Value, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    """The instant minus the shift, printed in the output zone; NULL when rejected."""
    return format_instant(event_instant_ms(x, opts), opts)


def format_instant(instant_ms: Column, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    return format_epoch_ms(instant_ms - F.lit(opts.shift_ms) + F.lit(opts.zone_ms))


# ---------------------------------------------------------------- arrays


def second_colon_piece(element_json: Column) -> Column:
    """Second ``:``-separated piece of an element's JSON text with its first and last character dropped.

    Pieces follow Java's ``String.split``: trailing empty pieces do not count,
    so the element is rejected (NULL) unless some non-colon character follows
    its first colon.
    """
    inner = F.substring(element_json, 2, F.length(element_json) - 2)
    has_second = (F.length(element_json) >= 2) & F.regexp_like(inner, F.lit(r"^[^:]*:.*[^:]"))
    return F.when(has_second, F.regexp_extract(inner, r"^[^:]*:([^:]*)", 1))


def is_object_value(x: Value) -> Column:
    """The value is a JSON object, or text that parses as exactly one."""
    return F.coalesce((x.kind == "object") | ((x.kind == "string") & x.text.contains("{") & J.is_json_object(x.text)), F.lit(False))


def wrapped_member(x: Value, key: Column) -> Column:
    """Member ``key`` of an object value (or of the object its text holds), as a variant."""
    return F.when(is_object_value(x), J.member(J.parse_fields(x.text), key))


def object_items(wrapped: Column) -> Column:
    """Items cut from a wrapped list of objects; NULL when rejected.

    The member must be an array; each element's compact JSON text (keys in
    code point order) is cut by :func:`second_colon_piece`.
    """
    texts = F.transform(F.try_variant_get(wrapped, "$", "array<variant>"), J.variant_json)
    return J.once(F.transform(texts, second_colon_piece), lambda pieces: F.when(F.forall(pieces, lambda p: p.isNotNull()), pieces))


def delimited_items(text: Column) -> Column:
    """Drop the last character, split on commas, drop trailing empty items (Java ``split``).

    NULL and empty text are rejected (NULL).
    """
    body = F.substring(text, 1, F.length(text) - 1)
    kept = F.regexp_replace(body, r",+\z", "")
    return (
        F.when(F.length(text) < 1, F.lit(None))
        .when(body == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, ",", -1))
    )


def array_items(x: Value, key: Column) -> Column:
    """``Array``: :func:`object_items` when the value is a JSON object, else :func:`delimited_items`."""

    def items(is_object: Column) -> Column:
        return F.when(is_object, object_items(J.member(J.parse_fields(x.text), key))).otherwise(delimited_items(x.text))

    return J.once(is_object_value(x), items)


def unwrapped_json(wrapped: Column) -> Column:
    """JSON text of a wrapped member; NULL when it is missing or JSON null."""
    return F.when(J.json_kind(wrapped) != "null", J.variant_json(wrapped))


# ---------------------------------------------------------------- counters and names


def change_direction(old: Value, new: Value, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    """Increase label when ``new > old`` as integers, else decrease (a tie is a decrease).

    NULL (rejected) when either side is missing, null or not an integer.
    """
    o = integer_value(old)
    n = integer_value(new)
    return F.when(o.isNotNull() & n.isNotNull(), F.when(n > o, opts.change_up).otherwise(opts.change_down))


def alias_route(raw_name: Column, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    """Route of an event: the alias target for the raw reminder names, else the raw name."""
    route = raw_name
    for source, target in reversed(list(opts.aliases.items())):
        route = F.when(raw_name == source, F.lit(target)).otherwise(route)
    return route


def is_aliased(raw_name: Column, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    return F.coalesce(raw_name.isin(*opts.aliases.keys()), F.lit(False))
