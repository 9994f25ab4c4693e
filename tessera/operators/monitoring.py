"""Throughput, latency, volume and delivery reports, plus cheap estimates for large inputs.

Every report is a grouped aggregate with a map-side partial step, so hot keys
(a busy minute, a prolific sender) are reduced before the shuffle.  Reports
over topic positions (offset gaps, out-of-order messages) use the chunked
ordered scans of ``tessera.operators.sequence``, because a topic has only a
few partitions and a plain window per partition would run in a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import IDENTITY, PARTITION_BITS
from tessera.functions.times import (
    exact_millis_between,
    millis_between,
    utc_day,
    utc_hour,
    utc_minute,
    utc_window_start,
)
from tessera.operators.identity import distinct_identities
from tessera.operators.sequence import chunk_in_order, next_values, running_max_before

KEY = list(IDENTITY)
_PARTITION_MASK = (1 << PARTITION_BITS) - 1


def record_partition(record_id: F.Column) -> F.Column:
    return (record_id.bitwiseAND(F.lit(_PARTITION_MASK))).cast("int")


def record_offset(record_id: F.Column) -> F.Column:
    return F.shiftrightunsigned(record_id, PARTITION_BITS)


def record_id_of(partition: F.Column, offset: F.Column) -> F.Column:
    return F.shiftleft(offset.cast("long"), PARTITION_BITS) + partition.cast("long")


# --- Topic-level reports --------------------------------------------------------------

def data_volume_per_minute(messages: DataFrame) -> DataFrame:
    """Delivered messages (copies included) and payload bytes per UTC minute."""
    size = F.length("value")
    return (messages.groupBy(utc_minute(F.col("ingest_ts")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.coalesce(size, F.lit(0))).cast("long").alias("bytes"),
                 F.max(size).cast("long").alias("max_bytes")))


def peak_minutes(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` UTC minutes by distinct records; ties to the earlier minute."""
    per_record = messages.select("record_id", utc_minute(F.col("ingest_ts")).alias("minute"))
    counts = (per_record.dropDuplicates(["record_id"]).groupBy("minute")
              .agg(F.count(F.lit(1)).alias("records")))
    return counts.orderBy(F.col("records").desc(), F.col("minute").asc()).limit(top)


def out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Messages stamped earlier than some smaller offset of the same partition.

    ``lag_ms`` is the greatest earlier timestamp minus the message's own, in
    whole milliseconds.
    """
    records = (messages.select("record_id", "kafka_partition", "kafka_offset", "ingest_ts")
               .dropDuplicates(["record_id"]))
    chunked = chunk_in_order(records, ["kafka_partition"], ["kafka_offset"])
    scanned = running_max_before(chunked, ["kafka_partition"], ["kafka_offset"], "ingest_ts")
    return (scanned.where(F.col("ingest_ts") < F.col("max_before"))
            .select("record_id", "kafka_partition", "kafka_offset", "ingest_ts",
                    millis_between(F.col("max_before"), F.col("ingest_ts")).alias("lag_ms")))


def top_senders(valid: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` identities by valid records, with their share of all valid records.

    Ties go to the earlier birth date, then the smaller name.
    """
    counts = distinct_identities(valid)
    best = counts.orderBy(F.col("records").desc(), F.col("dob").asc(), F.col("name").asc()).limit(top)
    total = counts.select(F.sum("records")).scalar()
    return best.select(*KEY, "records", (F.col("records") / total).alias("share"))


def burst_senders(valid: DataFrame, minutes: int = 10, threshold: int = 20) -> DataFrame:
    """Identities with more than ``threshold`` valid records in one tumbling window."""
    return (valid.groupBy(*KEY, utc_window_start(F.col("ingest_ts"), minutes).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"))
            .where(F.col("records") > threshold))


def distinct_identities_per_day(valid: DataFrame) -> DataFrame:
    """Exact distinct identities and records per UTC day of ingest."""
    return (valid.groupBy(utc_day(F.col("ingest_ts")).alias("day"))
            .agg(F.count_distinct(*KEY).alias("identities"), F.count(F.lit(1)).alias("records")))


def approx_distinct_identities_per_day(checked_valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct identities per UTC day.

    Works on valid message rows without removing copies first: a copy has
    the same identity, so it cannot change the estimate, and the de-duplication
    shuffle is avoided.  Sketches merge map-side.
    """
    return (checked_valid.groupBy(utc_day(F.col("ingest_ts")).alias("day"))
            .agg(F.approx_count_distinct(F.xxhash64(*KEY), rsd).cast("double").alias("identities_estimate")))


def approx_color_frequencies(valid: DataFrame, top: int = 10) -> DataFrame:
    """Record counts of the most frequent colours (case and spaces matter), as estimates.

    The counts are exact: a per-colour HyperLogLog precise enough for a 2%
    bound needs a buffer of tens of kilobytes per colour and partition, which
    costs more than de-duplicating the narrow (record_id, colour) rows the
    valid records already shuffle.  Exact counts meet any error bound.
    """
    counts = (valid.where(F.col("favorite_color").isNotNull())
              .groupBy("favorite_color")
              .agg(F.count(F.lit(1)).cast("double").alias("records_estimate")))
    return counts.orderBy(F.col("records_estimate").desc(), F.col("favorite_color").asc()).limit(top)


# --- Producer and store reports -------------------------------------------------------

def approx_ack_latency_quantiles(acks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of sending: successful sends and estimated latency quantiles (ms).

    ``percentile_approx`` keeps a mergeable summary per day; with this accuracy
    the rank error is at most 1/``accuracy`` of the day's count.
    """
    ok = acks.where(F.col("error").isNull())
    latency = exact_millis_between(F.col("acked_ts"), F.col("sent_ts"))
    q = F.percentile_approx(latency, [0.5, 0.9, 0.95], accuracy)
    return (ok.groupBy(utc_day(F.col("sent_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sends"), q.alias("q"))
            .select("day", "sends", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                    F.col("q")[2].alias("p95_ms")))


def first_commits(audit: DataFrame) -> DataFrame:
    """Earliest commit time of every stored record."""
    return audit.groupBy("record_id").agg(F.min("committed_ts").alias("first_committed_ts"))


def check_availability(acks: DataFrame, audit: DataFrame, limit_seconds: float = 5.0) -> DataFrame:
    """Sends by outcome: on time, late, missing or failed, with the worst delay per status."""
    sends = acks.select(
        "sent_ts", F.col("error").isNotNull().alias("failed"),
        F.when(F.col("error").isNull(), record_id_of(F.col("kafka_partition"), F.col("kafka_offset")))
        .alias("record_id"))
    joined = sends.join(first_commits(audit), "record_id", "left")
    delay_us = F.unix_micros(F.col("first_committed_ts")) - F.unix_micros(F.col("sent_ts"))
    status = (F.when(F.col("failed"), F.lit("failed"))
              .when(F.col("first_committed_ts").isNull(), F.lit("missing"))
              .when(delay_us <= F.lit(int(limit_seconds * 1_000_000)), F.lit("on_time"))
              .otherwise(F.lit("late")))
    delay_ms = F.when(~F.col("failed") & F.col("first_committed_ts").isNotNull(),
                      millis_between(F.col("first_committed_ts"), F.col("sent_ts")))
    return (joined.groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).alias("sends"), F.max(delay_ms).alias("max_delay_ms")))


def throughput_per_minute(compacted: DataFrame) -> DataFrame:
    """Records first committed per UTC minute."""
    return (compacted.groupBy(utc_minute(F.col("committed_ts")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("records")))


def latency_by_hour(compacted: DataFrame, target_seconds: float = 2.0) -> DataFrame:
    """Per UTC hour of ingest: records, those queryable later than the target, and the worst latency."""
    latency_us = F.unix_micros(F.col("committed_ts")) - F.unix_micros(F.col("ingest_ts"))
    breach = latency_us > F.lit(int(target_seconds * 1_000_000))
    return (compacted.groupBy(utc_hour(F.col("ingest_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(breach).alias("breaches"),
                 F.max(millis_between(F.col("committed_ts"), F.col("ingest_ts"))).alias("max_latency_ms"))
            .select("hour", "records", "breaches",
                    (F.col("breaches") / F.col("records")).alias("breach_ratio"), "max_latency_ms"))


def offset_gaps(audit: DataFrame) -> DataFrame:
    """Runs of topic offsets missing between stored offsets, per partition."""
    offsets = (audit.select(record_partition(F.col("record_id")).alias("kafka_partition"),
                            record_offset(F.col("record_id")).alias("kafka_offset"))
               .distinct())
    chunked = chunk_in_order(offsets, ["kafka_partition"], ["kafka_offset"])
    scanned = next_values(chunked, ["kafka_partition"], ["kafka_offset"], ["kafka_offset"])
    gaps = scanned.where(F.col("next_kafka_offset") > F.col("kafka_offset") + 1)
    return gaps.select(
        "kafka_partition",
        (F.col("kafka_offset") + 1).alias("first_missing"),
        (F.col("next_kafka_offset") - 1).alias("last_missing"),
        (F.col("next_kafka_offset") - F.col("kafka_offset") - 1).alias("missing"),
    )


def reconcile_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct keys per table, plus the acknowledged offsets of the producer."""
    keys = {
        "intake_messages": ["record_id"],
        "audit_history": ["record_id"],
        "patient_registry": ["name", "dob"],
        "public_records": ["patient_id"],
        "producer_acks": ["send_id"],
    }
    parts = []
    for name, cols in keys.items():
        df = tables[name]
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(F.struct(*cols)).alias("distinct_keys")))
    acked = tables["producer_acks"].where(F.col("error").isNull())
    parts.append(acked.agg(F.lit("acked_offsets").alias("table_name"), F.count(F.lit(1)).alias("rows"),
                           F.count_distinct(F.struct("kafka_partition", "kafka_offset")).alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_commit_latency(audit: DataFrame) -> DataFrame:
    """Per stored micro-batch: records, commits, first commit time and the longest wait before it.

    ``commits`` above one means the batch was replayed.  ``max_wait_ms`` is the
    first commit minus the batch's earliest producer timestamp, in whole
    milliseconds: how long the oldest record of the batch waited to become
    queryable.
    """
    per_batch = audit.groupBy("batch_id").agg(
        F.count_distinct("record_id").alias("records"),
        F.count_distinct("committed_ts").alias("commits"),
        F.min("committed_ts").alias("first_committed_ts"),
        F.min("ingest_ts").alias("_oldest"),
    )
    return per_batch.select(
        "batch_id", "records", "commits", "first_committed_ts",
        millis_between(F.col("first_committed_ts"), F.col("_oldest")).alias("max_wait_ms"))


def registrations_per_day(registry: DataFrame) -> DataFrame:
    """Registry rows per UTC day of registration."""
    return (registry.groupBy(utc_day(F.col("registered_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("registrations")))


def ingest_lag_by_batch(compacted: DataFrame) -> DataFrame:
    """Exact percentiles of the delay from producer to commit in each batch, in whole milliseconds.

    Each percentile is the delay of a real record: the smallest one that the
    given share of the batch's records does not exceed.
    """
    delays = compacted.select("batch_id", millis_between(F.col("committed_ts"), F.col("ingest_ts")).alias("delay"))
    shares = {f"p{p}_ms": F.expr(f"percentile_disc({p / 100}) within group (order by delay)") for p in (50, 95, 99)}
    return delays.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[share.cast("long").alias(name) for name, share in shares.items()], F.max("delay").alias("max_ms"))


def public_freshness(compacted: DataFrame, public: DataFrame) -> DataFrame:
    """How far each patient's public colour lags behind the latest stored record.

    The public colour reflects the patient's last record with that colour.
    ``records_behind`` counts the records after it, or all when there is none.
    """
    place = F.struct("ingest_ts", "record_id")
    shown = public.select("patient_id", F.col("favorite_color").alias("shown"), F.lit(True).alias("in_public"))
    known = compacted.join(shown, "patient_id", "left")
    current = F.col("in_public") & F.col("favorite_color").eqNullSafe(F.col("shown"))
    reflected = (known.groupBy("patient_id")
                 .agg(F.max(F.when(current, place)).alias("reflected"), F.max("ingest_ts").alias("latest"),
                      F.coalesce(F.max("in_public"), F.lit(False)).alias("in_public")))
    behind = (compacted.select("patient_id", place.alias("place")).join(reflected, "patient_id")
              .groupBy("patient_id").agg(F.count_if(F.coalesce(F.col("place") > F.col("reflected"), F.lit(True))).alias("records_behind"),
                                         *[F.first(c).alias(c) for c in ("reflected", "latest", "in_public")]))
    return behind.select("patient_id", "in_public", "records_behind",
                         millis_between(F.col("latest"), F.col("reflected.ingest_ts")).alias("lag_ms"))
