"""Running aggregates over the message stream, kept in checkpointed streaming state.

None of these streams has a watermark: records may arrive hours late and must
still count, so state is kept for as long as the stream runs (use the RocksDB
state store provider for large state).  Redelivered copies are removed with
``dropDuplicates`` on ``record_id`` before counting, also in state.

Results leave the stream in update mode: each micro-batch writes the rows it
changed into its own ``batch_id=N`` folder (overwritten on replay), and the
current table is the newest row per key.  A restart resumes from the
checkpoint, so counts are neither lost nor doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.config import DEFAULT_COLOR_LIMIT, IDENTITY
from tessera.functions.times import utc_hour, utc_minute
from tessera.operators.records import check_messages

KEY = list(IDENTITY)


def _changes_sink(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")
    return write


def start_update_stream(aggregated: DataFrame, folder: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing changed rows per batch to ``folder``."""
    return (aggregated.writeStream.outputMode("update")
            .foreachBatch(_changes_sink(folder))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start())


def current_table(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key among the change folders of an update stream."""
    changes = spark.read.option("basePath", folder).parquet(folder)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    newest = F.max(F.struct(F.col("batch_id").alias("b"), F.struct(*values).alias("v")))
    return (changes.groupBy(*keys).agg(newest.alias("_n"))
            .select(*keys, "_n.v.*"))


def valid_record_stream(messages: DataFrame, color_limit: int = DEFAULT_COLOR_LIMIT) -> DataFrame:
    """Valid records of a message stream, each record once (state on record_id)."""
    checked = check_messages(messages, color_limit)
    return (checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
            .dropDuplicates(["record_id"]))


def records_per_minute(messages: DataFrame) -> DataFrame:
    """Running count of distinct valid records per UTC minute of producer time."""
    return (valid_record_stream(messages)
            .groupBy(utc_minute(F.col("ingest_ts")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("records")))


def quarantine_counts(messages: DataFrame, color_limit: int = DEFAULT_COLOR_LIMIT) -> DataFrame:
    """Running count of distinct rejected records per reason."""
    checked = check_messages(messages, color_limit)
    return (checked.where(F.col("reject_reason").isNotNull())
            .select("record_id", "reject_reason").dropDuplicates(["record_id"])
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages")))


def first_records_of_new_identities(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per identity absent from the registry: its first valid record in record order.

    The registry is a static table joined to the stream (stream-static
    anti-join).  The minimum is kept in state, so a late record that comes
    before the current first one replaces it.
    """
    valid = check_messages(messages).where(F.col("reject_reason").isNull())
    new = valid.join(registry.select(*KEY), KEY, "left_anti")
    return new.groupBy(*KEY).agg(F.min(F.struct("ingest_ts", "record_id")).alias("first"))


def new_identities_per_hour(first_records: DataFrame) -> DataFrame:
    """Count identities in the UTC hour of their first record (from ``current_table``)."""
    return (first_records.groupBy(utc_hour(F.col("first.ingest_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("new_identities")))


def dedupe_stream(messages: DataFrame) -> DataFrame:
    """Each record_id once, when its first copy arrives; later copies are dropped.

    The set of seen record IDs lives in checkpointed state and never expires,
    so no record is dropped for being late.
    """
    return messages.dropDuplicates(["record_id"])


def start_append_stream(df: DataFrame, folder: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Run an append-mode stream into a Parquet folder (the file sink is exactly-once)."""
    return (df.writeStream.format("parquet").option("path", folder)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start())


__all__ = [
    "current_table",
    "dedupe_stream",
    "first_records_of_new_identities",
    "new_identities_per_hour",
    "quarantine_counts",
    "records_per_minute",
    "start_append_stream",
    "start_update_stream",
    "valid_record_stream",
]
