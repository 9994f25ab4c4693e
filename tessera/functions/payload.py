"""Decoding and field extraction for topic message bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The three fields a message carries; JSON keys are case-sensitive.
MESSAGE_FIELDS = ("name", "DOB", "favorite_color")

# A body is parsed as the first of two array elements; this field marks the second.
_END = "_end"

MESSAGE_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in (*MESSAGE_FIELDS, _END)]))
ENTRIES_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

# Lines that the parser may have made from a number written in another way.
_REWRITTEN = r'(?m)^(0|-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")$'

# What stands before a number outside strings, and the number.
_NUMBER = r'\G((?:[^"0-9-]*+"[^"]*+")*+[^"0-9-]*+)(-?[0-9][0-9.eE+-]*+)'

# Strict JSON: no single quotes, no unquoted names, no comments.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
}


def decode_utf8(value: Column) -> Column:
    """Message bytes as text, or null when they are not valid UTF-8.

    The cast reinterprets the bytes without checking them;
    ``try_validate_utf8`` then nulls any invalid sequence instead of
    substituting replacement characters.
    """
    return F.try_validate_utf8(value.cast("string"))


def _once(df: DataFrame, keep, column: Column, name: str) -> DataFrame:
    """Evaluate ``column`` once per row behind a Generate node.

    The optimizer pushes filters through projections by substituting the
    projected expression, so a costly parse referenced by several later
    columns and filters would be evaluated once per reference.  Generated
    columns cannot be substituted, so the expression runs exactly once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(column.alias(name)))))


def _parsed(payload: Column, schema: T.ArrayType, end: Column) -> Column:
    """The payload as first element of an array whose second element holds ``end``."""
    return F.from_json(F.concat(F.lit("["), payload, F.lit(f',{{"{_END}":"'), end, F.lit('"}]')), schema, _JSON_OPTIONS)


def _end_mark(payload: Column) -> Column:
    """A text that a payload can't hold by accident: its own length and hash."""
    return F.concat_ws(".", F.length(payload), F.xxhash64(payload))


def _single(elements: Column, end: Column) -> Column:
    """True if the payload is one object: text after it, a second object or an open
    bracket leave no two elements with the mark in the second one."""
    second = F.get(elements, F.lit(1))[_END]
    return F.coalesce((F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull() & (second == end), F.lit(False))


def _numbers_quoted(payload: Column) -> Column:
    """Valid JSON with every number as a string, so that its digits stay as written.

    Escaped quotes are written by their code first, so that a quote always
    begins or ends a string.
    """
    plain = F.replace(F.replace(payload, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    return F.regexp_replace(plain, _NUMBER, '$1"$2"')


def with_message_entries(messages: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``entries``: all top-level keys of a message with their values as text.

    Rows whose body is not a single JSON object are left out.  ``entries`` is an
    array of ``key`` and ``value`` in the order of the message, repeated keys
    included; a JSON null gives a null value.  Each body is parsed once.
    """
    payload, end = F.col("_payload"), _end_mark(F.col("_payload"))
    decoded = _once(messages, keep, decode_utf8(F.col("value")), "_payload")
    parsed = _once(decoded, [*keep, "_payload"], _parsed(payload, ENTRIES_SCHEMA, end), "_json")
    return (parsed.where(_single(F.col("_json"), end))
            .select(*keep, F.map_entries(F.get("_json", F.lit(0))).alias("entries")))


def with_message_fields(messages: DataFrame, *keep: str) -> DataFrame:
    """Decode and parse each message body once; return ``keep`` plus the fields.

    Output columns: ``malformed`` (true for null bodies, bytes that are not
    UTF-8, text that is not JSON, or JSON that is not a single object), and the
    text of the exact keys ``name``, ``DOB`` (as ``dob_text``) and
    ``favorite_color``, all null when the body is malformed.  A string gives
    its decoded text; a number, object or array gives its JSON text; for a
    repeated key the last occurrence wins.
    """
    keep, payload = list(keep), F.col("_payload")
    decoded = _once(messages, keep, decode_utf8(F.col("value")), "_payload")
    parsed = _once(decoded, [*keep, "_payload"], _parsed(payload, MESSAGE_SCHEMA, _end_mark(payload)), "_json")
    first = F.when(_single(F.col("_json"), _end_mark(payload)), F.get("_json", F.lit(0)))
    fields = parsed.select(*keep, "_payload", first.alias("_json"))
    # The parser rewrites numbers with a point or an exponent.  Only messages that may hold one are parsed again.
    texts = F.concat_ws("\n", *[F.col("_json")[name] for name in MESSAGE_FIELDS])
    exact = F.get(_parsed(_numbers_quoted(payload), MESSAGE_SCHEMA, F.lit("")), F.lit(0))
    fields = _once(fields, keep, F.when(texts.rlike(_REWRITTEN), exact).otherwise(F.col("_json")), "_json")
    return fields.select(
        *keep, F.col("_json").isNull().alias("malformed"),
        F.col("_json.name").alias("name"),
        F.col("_json.DOB").alias("dob_text"),
        F.col("_json.favorite_color").alias("favorite_color"),
    )
