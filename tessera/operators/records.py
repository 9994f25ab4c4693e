"""From raw topic messages to typed, validated patient records.

A message row carries ``record_id``, ``ingest_ts`` and ``value`` (the body's
bytes).  Redelivered copies share a ``record_id`` and are identical, so every
operator here returns one row per record.  Parsing is a narrow (per-row)
projection; the one shuffle is the de-duplication on ``record_id``, which is
balanced because record IDs are unique per message.  Wide payload bytes are
dropped before that shuffle wherever the output does not need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import DEFAULT_COLOR_LIMIT
from tessera.functions.dates import strict_date
from tessera.functions.payload import decode_utf8, with_message_entries, with_message_fields
from tessera.functions.times import utc_day


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per ``record_id``; copies are identical, so any one is kept.

    Planned as a hash aggregate with a map-side partial step, so copies that
    sit in the same input split never cross the network.
    """
    return messages.dropDuplicates(["record_id"])


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Record IDs delivered more than once, with the number of copies."""
    return (messages.groupBy("record_id")
            .agg(F.first("kafka_partition").alias("kafka_partition"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def decode_payload(messages: DataFrame) -> DataFrame:
    """Message bytes as UTF-8 text; null for bytes that are not valid UTF-8."""
    return dedupe_messages(
        messages.select("record_id", decode_utf8(F.col("value")).alias("payload"))
    )


def _fields(messages: DataFrame, *keep: str) -> DataFrame:
    return with_message_fields(messages, *keep)


def extract_fields(messages: DataFrame) -> DataFrame:
    """The case-sensitive fields ``name``, ``DOB`` and ``favorite_color`` as text.

    ``malformed`` flags bodies that are not a single JSON object; their fields
    are null.
    """
    return dedupe_messages(_fields(messages, "record_id"))


def message_fields(messages: DataFrame) -> DataFrame:
    """Every top-level key of the well-formed messages: how many records have it, and since when.

    ``null_values`` counts the records whose last value under the key is null.
    Redelivered copies count once.
    """
    entries = with_message_entries(messages, "record_id", "ingest_ts")
    keys, values = F.col("entries.key"), F.col("entries.value")
    last = F.transform(F.array_distinct(keys), lambda key: F.struct(
        key.alias("field"), F.get(values, F.size(keys) - F.array_position(F.reverse(keys), key)).isNull().alias("is_null")))
    found = dedupe_messages(entries.select("record_id", "ingest_ts", last.alias("fields")))
    return (found.select("ingest_ts", F.inline("fields")).groupBy("field")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_null").alias("null_values"),
                 F.min("ingest_ts").alias("first_ts"), F.max("ingest_ts").alias("last_ts")))


def _checked(messages: DataFrame, color_limit: int, *keep: str) -> DataFrame:
    fields = _fields(messages, "record_id", "ingest_ts", *keep)
    fields = fields.select("*", strict_date(F.col("dob_text")).alias("_dob"))
    dob = F.col("_dob")
    reason = (F.when(F.col("malformed"), F.lit("malformed_payload"))
              .when(F.col("name").isNull(), F.lit("missing_name"))
              .when(F.col("dob_text").isNull(), F.lit("missing_dob"))
              .when(dob.isNull(), F.lit("invalid_dob"))
              .when(F.length("favorite_color") > color_limit, F.lit("value_too_long")))
    return fields.select(
        "record_id", "ingest_ts", *keep, "name", dob.alias("dob"), "favorite_color",
        reason.alias("reject_reason"),
    )


def coerce_types(messages: DataFrame) -> DataFrame:
    """Well-formed messages with typed columns: a strict ``yyyy-MM-dd`` date of birth."""
    fields = _fields(messages, "record_id", "ingest_ts").where(~F.col("malformed"))
    typed = fields.select("record_id", "ingest_ts", "name",
                          strict_date(F.col("dob_text")).alias("dob"), "favorite_color")
    return dedupe_messages(typed)


def check_messages(messages: DataFrame, color_limit: int = DEFAULT_COLOR_LIMIT) -> DataFrame:
    """Per message row (copies not removed): typed fields and the reject reason.

    The narrow half of validation, used by the stream where copies are removed
    by streaming state instead of a batch shuffle.
    """
    return _checked(messages, color_limit)


def validate_records(messages: DataFrame, color_limit: int = DEFAULT_COLOR_LIMIT) -> DataFrame:
    """One row per record with its reject reason, or null for a valid record.

    Reasons, first that applies: ``malformed_payload``, ``missing_name``,
    ``missing_dob``, ``invalid_dob``, ``value_too_long`` (colour longer than
    ``color_limit`` code points).  Nothing is trimmed or truncated.
    """
    return dedupe_messages(_checked(messages, color_limit))


def valid_records(messages: DataFrame, color_limit: int = DEFAULT_COLOR_LIMIT) -> DataFrame:
    """The valid patient records, typed, one per record.

    The filter runs before the de-duplication shuffle, so rejected rows and
    the payload bytes never cross the network.
    """
    checked = _checked(messages, color_limit).where(F.col("reject_reason").isNull())
    return dedupe_messages(checked.drop("reject_reason"))


def quarantine_messages(messages: DataFrame, color_limit: int = DEFAULT_COLOR_LIMIT) -> DataFrame:
    """Rejected messages, bytes unchanged, with the reason they were rejected."""
    checked = _checked(messages, color_limit, "value").where(F.col("reject_reason").isNotNull())
    return dedupe_messages(checked.select("record_id", "ingest_ts", "value", "reject_reason"))


def reject_reason_counts(messages: DataFrame, color_limit: int = DEFAULT_COLOR_LIMIT) -> DataFrame:
    """Rejected records per UTC day and reason; copies count once."""
    rejected = (_checked(messages, color_limit).where(F.col("reject_reason").isNotNull())
                .select("record_id", utc_day(F.col("ingest_ts")).alias("day"), "reject_reason"))
    return (dedupe_messages(rejected).groupBy("day", "reject_reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def validate_with_color_limit(messages: DataFrame, limit: int,
                              default_limit: int = DEFAULT_COLOR_LIMIT) -> DataFrame:
    """Records whose reject reason changes when the colour limit changes.

    Both reasons come from one parse: the limit only matters once the earlier
    rules have passed, so the second reason is derived from the first.
    """
    checked = _checked(messages, default_limit)
    too_long = F.length("favorite_color") > limit
    earlier_rules = F.col("reject_reason").isNotNull() & (F.col("reject_reason") != "value_too_long")
    new_reason = (F.when(earlier_rules, F.col("reject_reason"))
                  .when(too_long, F.lit("value_too_long")))
    diff = (checked.select("record_id", "favorite_color",
                           F.col("reject_reason").alias("old_reason"), new_reason.alias("new_reason"))
            .where(~F.col("old_reason").eqNullSafe(F.col("new_reason"))))
    return dedupe_messages(diff)
