"""Message streams: a topic on a broker, or Parquet files that stand in for one.

Both give the same columns: ``record_id`` (``offset * 65536 + partition``),
``topic``, ``kafka_partition``, ``kafka_offset``, ``ingest_ts`` (the
producer's timestamp) and ``value`` (the body's bytes).  Streams read from the
earliest message on first start; after that the checkpoint decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.config import PARTITION_BITS

MESSAGE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


def read_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message files (Parquet) from ``folder``; new files become new batches.

    A file stream cannot point at a single file, so ``glob`` selects files in
    the folder.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to a topic on a broker and map it to the message columns.

    Needs the Kafka connector on the classpath.  Starts from the earliest
    offset on first start, and fails rather than skipping data that aged out.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.shiftleft(F.col("offset"), PARTITION_BITS) + F.col("partition")).alias("record_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value"),
    )


def land_messages(messages: DataFrame, folder: str, files: int) -> None:
    """Write messages, unchanged, as ``files`` Parquet files cut by topic position.

    The files act as topic segments for a file stream: each holds a
    contiguous range of (offset, partition), so a stream with one file per
    trigger sees the topic in roughly arrival order.
    """
    (messages.repartitionByRange(files, "kafka_offset", "kafka_partition")
     .sortWithinPartitions("kafka_offset", "kafka_partition")
     .write.mode("errorifexists").parquet(folder))


def publish_messages(records: DataFrame) -> DataFrame:
    """Encode stored records as topic messages (UTF-8 JSON bodies).

    Each body is one object with exactly ``name``, ``DOB`` (``yyyy-MM-dd``) and
    ``favorite_color``; a null colour is written as JSON null, so reading the
    message back returns the stored values.
    """
    body = F.to_json(
        F.struct(F.col("name").alias("name"),
                 F.date_format("dob", "yyyy-MM-dd").alias("DOB"),
                 F.col("favorite_color").alias("favorite_color")),
        {"ignoreNullFields": "false"},
    )
    return records.select("record_id", "ingest_ts", F.encode(body, "UTF-8").alias("value"))


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send messages to a topic (needs the Kafka connector)."""
    (messages.select(F.col("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
