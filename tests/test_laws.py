"""Laws: merging is idempotent, and running counts survive a restart."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.history import rebuild_public, upsert_public
from tessera.plans import jobs
from tessera.sources.stream import MESSAGE_SCHEMA, read_file_stream
from tessera.streaming import aggregates

from . import intake_reference as ref
from .helpers import assert_same_rows, spark_rows


def test_upsert_is_idempotent(spark, sf001):
    public = spark.read.parquet(f"{sf001}/public_records.parquet")
    latest = rebuild_public(jobs._public_log(spark, sf001))
    once = upsert_public(public, latest)
    twice = upsert_public(once, latest)
    assert_same_rows(spark_rows(twice), spark_rows(once))
    assert once.count() == once.select("patient_id").distinct().count()


def test_running_counts_survive_restart(spark, sf0001, workdir):
    messages = spark.read.parquet(f"{sf0001}/intake_messages.parquet")
    middle = messages.approxQuantile("kafka_offset", [0.5], 0.0)[0]
    topic, changes, checkpoint = f"{workdir}/topic", f"{workdir}/changes", f"{workdir}/checkpoint"

    def run():
        stream = read_file_stream(spark, topic, glob="*.parquet", max_files_per_trigger=1)
        query = aggregates.start_update_stream(aggregates.records_per_minute(stream), changes, checkpoint,
                                               trigger={"availableNow": True})
        query.awaitTermination()

    messages.where(F.col("kafka_offset") <= middle).select(*MESSAGE_SCHEMA.names) \
        .coalesce(1).write.mode("append").parquet(topic)
    run()
    messages.where(F.col("kafka_offset") > middle).select(*MESSAGE_SCHEMA.names) \
        .coalesce(1).write.mode("append").parquet(topic)
    run()
    got = spark_rows(aggregates.current_table(spark, changes, ["minute"]), ["minute", "records"])
    checked = ref.checked(sf0001)
    want = Counter(e[0].replace(second=0, microsecond=0) for e in checked.values() if e[-1] is None)
    assert_same_rows(got, list(want.items()))
