"""The ingest job: validate messages, resolve identities, store every result once per batch.

Order of work for micro-batch N (each store keeps one ``batch_id=N`` folder):

1. Copies: the stream removes redelivered copies with checkpointed
   de-duplication state on ``record_id``; a thin raw branch of the same batch
   carries only record IDs, so the batch also knows how many messages arrived.
2. Validate the first copies and persist the result (the only copy of the
   batch the later steps read, so counts and writes agree).
3. Registry: unless batch N's registry folder is already complete, find the
   batch's identities missing from the registry, mint one ID per identity and
   write them.  The registry is then read back from storage and joined to the
   records, so no ID is used before it is durable and a replay reuses it.
4. Audit, public log and quarantine are written for batch N in parallel
   driver threads (overwriting the folder on replay), each with its own error
   handling.  The IDs they carry are read from the stored registry, so the
   sinks agree even though each evaluates the batch's join.
   An attempt in which a store failed is recorded before the batch fails.
   Stores named in ``tolerated_sinks`` may fail without stopping the stream;
   ``redeliver`` writes later what they missed.
5. The metrics row is written last.  Readers use only committed batches.
   Every ``consolidate_every`` batches the registry store is rewritten into
   one base, so the registry read of each batch does not grow with the
   number of batches.

Nothing is logged but counts and timings: names and birth dates never reach
the log.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.config import IDENTITY, IngestConfig
from tessera.operators.identity import attach_ids, distinct_keys, mint_ids, registry_ids
from tessera.operators.records import _checked
from tessera.operators.privacy import sample_json
from tessera.session import materialize, shared_dir
from tessera.sources.stores import METRICS_SCHEMA, PUBLIC_LOG_SCHEMA, REGISTRY_SCHEMA, SEED_BATCH, Stores, path_exists, remove
from tessera.streaming.history_table import HistoryTable
from tessera.streaming.public_table import PublicTable

log = logging.getLogger(__name__)
KEY = list(IDENTITY)

AUDIT_COLUMNS = ("record_id", "ingest_ts", "name", "dob", "favorite_color", "patient_id")
PUBLIC_LOG_COLUMNS = ("patient_id", "favorite_color", "ingest_ts", "record_id")
QUARANTINE_COLUMNS = ("record_id", "ingest_ts", "value", "reject_reason")
SINKS = ("audit", "public", "quarantine")

# Batches that replay quarantined messages are numbered from here, clear of the stream's own.
FIRST_REPLAY = 1 << 40

# More replays than a deployment ever runs.
REPLAYS = 1 << 20


class SinkError(RuntimeError):
    """One or more sinks failed for a batch."""


class IngestJob:
    """Resolve and store topic messages batch by batch.

    registry: the stored identity registry (name, dob, patient_id) that the job
        starts from; IDs minted by the job go to the ``registry`` store.
    stores: where the job keeps registry, audit, public log, quarantine and
        metrics.
    fault: an optional hook ``fault(batch_id, step)`` called after each write,
        and before it with "opened" added, used to test recovery from failures.
    public_table: a stored public table to keep current.  It is merged every
        ``config.publish_every`` batches and by ``publish_public``.
    history_table: a stored version history to keep current after every batch.
    stored_elsewhere: records that an earlier job stored.  Messages with their
        ``record_id`` are ignored.
    """

    def __init__(self, spark: SparkSession, registry: DataFrame, stores: Stores,
                 config: IngestConfig | None = None,
                 fault: Callable[[int, str], None] | None = None,
                 public_table: PublicTable | None = None,
                 history_table: HistoryTable | None = None,
                 stored_elsewhere: DataFrame | None = None) -> None:
        shared_dir(spark)
        self.spark = spark
        self.registry = registry.select(*KEY, "patient_id")
        self.stores = stores
        self.config = config or IngestConfig()
        self.fault = fault
        self.public_table = public_table
        self.history_table = history_table
        self.stored_elsewhere = stored_elsewhere

    # --- Registry ------------------------------------------------------------------------

    def _registry_rows(self, keys: DataFrame | None, without: int | None = None) -> DataFrame:
        minted = self.stores.read_all(self.spark, "registry", without)
        rows = (self.registry.withColumn("minted", F.lit(False))
                .unionByName(minted.select(*KEY, "patient_id", F.lit(True).alias("minted"))))
        if keys is not None:
            rows = rows.join(keys, KEY, "left_semi")
        return rows

    def registry_view(self, keys: DataFrame | None = None, without: int | None = None) -> DataFrame:
        """One ID per identity: that of the starting registry, else the minted one.

        With ``keys`` the registry is first cut to those identities by a
        semi-join, so only the batch's rows reach the de-duplicating aggregate.
        IDs minted in the batch ``without`` are left out.
        """
        return (self._registry_rows(keys, without)
                .groupBy(*KEY).agg(F.min(F.struct("minted", "patient_id")).alias("held"))
                .select(*KEY, "held.patient_id"))

    def resolve(self, valid: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """Attach durable IDs to the batch's valid records; return them and the new-ID count.

        New IDs are written first and only the stored registry is joined to the
        records, so a replay of the batch reuses the IDs it already stored.
        """
        keys = distinct_keys(valid)
        minted_before = self.stores.has_batch(self.spark, "registry", batch_id)
        # Stored, so that the registry is searched once and the join can split a person with very many records.
        self.stores.write_batch(self.registry_view(keys, None if minted_before else batch_id), "identities", batch_id)
        ids = self._stored_ids("identities", batch_id)
        if minted_before:
            return attach_ids(valid, ids), self._stored_ids("registry", batch_id).count()
        missing = keys.join(ids.select(*KEY), KEY, "left_anti")
        minted = Observation()
        rows = mint_ids(missing, self.config.id_mode, self.config.id_key)
        self.stores.write_batch(rows.observe(minted, F.count(F.lit(1)).alias("rows")), "registry", batch_id)
        new_count = minted.get["rows"]
        self._after(batch_id, "registry")
        return attach_ids(valid, ids.unionByName(self._stored_ids("registry", batch_id))), new_count

    def _stored_ids(self, store: str, batch_id: int) -> DataFrame:
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.stores.batch_path(store, batch_id))

    def _after(self, batch_id: int, step: str) -> None:
        if self.fault is not None:
            self.fault(batch_id, step)

    # --- One batch -----------------------------------------------------------------------

    def check(self, firsts: DataFrame) -> DataFrame:
        """Validate first copies: message columns plus typed fields and ``reject_reason``."""
        return _checked(firsts, self.config.color_limit, "value")

    def store_batch(self, checked: DataFrame, input_rows: int, batch_id: int,
                    started: float | None = None, replayed: bool = False) -> dict | None:
        """Resolve and store one batch of checked first copies; return its metrics row.

        ``started`` is the monotonic time at which the batch arrived; its
        duration counts from there.

        ``checked`` comes from ``check``.  Counts are observed while the stores
        are written, so they describe exactly what was stored.  A ``replayed``
        batch holds quarantined messages that now pass; they leave quarantine
        when its metrics row is written.
        """
        if input_rows == 0:
            return None
        started = started or time.monotonic()
        steps: dict[str, int] = {}

        def mark(step: str) -> None:
            steps[step] = int((time.monotonic() - started) * 1000)

        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        resolved_here = False
        try:
            valid = checked.where(F.col("reject_reason").isNull()).select(
                "record_id", "ingest_ts", *KEY, "favorite_color")
            rejected = checked.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)

            attempt = self.stores.attempts(self.spark, batch_id) + 1
            try:
                resolved, new_identities = self.resolve(valid, batch_id)
            except Exception as exc:
                self.stores.record_attempt(self.spark, batch_id, attempt, {"registry": f"failed: {type(exc).__name__}"})
                raise
            mark("registry")
            resolved_here = True
            stored_audit, stored_rejects = Observation(), Observation()
            outputs = {
                "audit": resolved.select(*AUDIT_COLUMNS).observe(stored_audit, F.count(F.lit(1)).alias("rows")),
                "public": resolved.select(*PUBLIC_LOG_COLUMNS),
                "quarantine": rejected.observe(stored_rejects, F.count(F.lit(1)).alias("rows")),
            }
            if replayed:
                outputs["released"] = valid.select("record_id")
            # A registry failure stops the batch before any other write, so a
            # batch that gets this far stored its registry rows.
            outcomes = {"registry": "ok", **self._fan_out(outputs, batch_id)}
            mark("stored")
            failed = {k for k, v in outcomes.items() if v != "ok"} - set(self.config.tolerated_sinks)
            if failed:
                # The batch stays uncommitted, so its replay fills the sinks that failed.
                self.stores.record_attempt(self.spark, batch_id, attempt, outcomes)
                raise SinkError(f"batch {batch_id}: sinks failed: {sorted(failed)}")

            valid_rows, rejected_rows = stored_audit.get["rows"], stored_rejects.get["rows"]
            metrics = {
                "batch_id": batch_id,
                "input_rows": int(input_rows),
                "valid_rows": int(valid_rows),
                "quarantined_rows": int(rejected_rows),
                "duplicate_rows": int(input_rows - valid_rows - rejected_rows),
                "new_identities": int(new_identities),
                "duration_ms": int((time.monotonic() - started) * 1000),
                "sink_outcomes": json.dumps(outcomes, sort_keys=True),
                "step_ms": json.dumps(steps),
                "attempt": attempt,
            }
            row = self.spark.createDataFrame([tuple(metrics[name] for name in METRICS_SCHEMA.names)], METRICS_SCHEMA)
            self.stores.write_batch(row.coalesce(1), "metrics", batch_id)
            every = self.config.consolidate_every
            if every and batch_id % every == every - 1 and not replayed:
                self.stores.consolidate(self.spark, "registry", batch_id)
            if self.public_table and (replayed or batch_id % self.config.publish_every == self.config.publish_every - 1):
                self.publish_public()
            if self.history_table:
                self.publish_history()
            if self.config.log_samples and outcomes.get("public") == "ok":
                public_rows = self.spark.read.schema(PUBLIC_LOG_SCHEMA).parquet(
                    self.stores.batch_path("public", batch_id))
                for row in sample_json(public_rows, self.config.log_samples).collect():
                    log.info("batch %s public sample: %s", batch_id, row["json"])
            log.info("batch %s: %s input, %s valid, %s quarantined, %s new identities, %s ms",
                     batch_id, metrics["input_rows"], metrics["valid_rows"],
                     metrics["quarantined_rows"], metrics["new_identities"], metrics["duration_ms"])
            return metrics
        finally:
            checked.unpersist()
            if resolved_here:
                remove(self.spark, self.stores.batch_path("identities", batch_id))

    def _fan_out(self, outputs: dict[str, DataFrame], batch_id: int) -> dict[str, str]:
        """Write sinks in parallel driver threads, each with its own error handling."""

        def write(name: str) -> str:
            try:
                self._after(batch_id, f"{name} opened")
                self.stores.write_batch(outputs[name], name, batch_id)
                self._after(batch_id, name)
                return "ok"
            except Exception as exc:
                log.error("batch %s: sink %s failed: %s", batch_id, name, type(exc).__name__)
                return f"failed: {type(exc).__name__}"

        if len(outputs) == 1:
            return {name: write(name) for name in outputs}
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            return dict(zip(outputs, pool.map(write, list(outputs))))

    def publish_public(self) -> None:
        """Merge every batch that the stored public table lacks."""
        _, new, version = self._unmerged(self.public_table.version())
        if new:
            # The audit store has every committed batch, also while the public log lacks some.
            self.public_table.merge(self.stores.read_batches(self.spark, "audit", new), version)

    def publish_history(self) -> None:
        """Bring every batch that the stored version history lacks into it."""
        merged, new, version = self._unmerged(self.history_table.version())
        if new:
            self.history_table.merge(self.stores.read_batches(self.spark, "audit", new),
                                     self.stores.read_batches(self.spark, "audit", merged), version)

    def _unmerged(self, version: int) -> tuple[list[int], list[int], int]:
        """Committed batches that a table's ``version`` holds, those it lacks, and the version that holds all.

        Versions count the stream's batches and, below them, the replays.
        """
        streamed, replays = divmod(version, REPLAYS)
        batches = [b for b in self.stores.stored_batches(self.spark, "metrics") if b != SEED_BATCH]
        new = [b for b in batches if streamed <= b < FIRST_REPLAY or b >= FIRST_REPLAY + replays]
        newest = (max((b for b in batches if b < FIRST_REPLAY), default=-1) + 1) * REPLAYS + sum(b >= FIRST_REPLAY for b in batches)
        return [b for b in batches if b not in new], new, newest

    def redeliver(self) -> int:
        """Write what tolerated sinks missed; return the number of batches delivered.

        The missed rows come from the audit store of the same batch, so a
        record keeps its time and never replaces a newer colour.  Every attempt
        is recorded, and a second run finds nothing to do.
        """
        last = (self.outcomes().where(F.col("sink") == "public").groupBy("batch_id")
                .agg(F.max(F.struct("attempt", "outcome")).alias("last")))
        missed = last.where(F.col("last.outcome") != "ok").orderBy("batch_id").collect()
        for row in missed:
            batch_id = row["batch_id"]
            rows = self.stores.read_batches(self.spark, "audit", [batch_id]).select(*PUBLIC_LOG_COLUMNS)
            outcome = self._fan_out({"public": rows}, batch_id)
            self.stores.record_attempt(self.spark, batch_id, row["last"]["attempt"] + 1, outcome)
            if outcome["public"] != "ok":
                raise SinkError(f"batch {batch_id}: the public store still fails")
        return len(missed)

    def replay_quarantine(self) -> dict | None:
        """Check quarantined messages under this job's rules and ingest those that now pass.

        They form one batch of their own.  Its metrics row is written last and
        makes everything visible at once: the new identities, the audit and
        public rows, and the messages' absence from quarantine.  After a
        failure the next run writes the same batch again.
        """
        held = self.quarantine().drop("reject_reason")
        # Stored apart: the batch writes to folders that the quarantine is read from.
        passing = materialize(self.check(held).where(F.col("reject_reason").isNull()), "replayed-messages")
        done = [b for b in self.stores.stored_batches(self.spark, "metrics") if b >= FIRST_REPLAY]
        return self.store_batch(passing, passing.count(), max(done, default=FIRST_REPLAY - 1) + 1, replayed=True)

    # --- Bounded and streaming runs ---------------------------------------------------------

    def run_bounded(self, messages: DataFrame, batch_id: int = 0) -> dict | None:
        """Process a bounded set of messages as one batch (backfill)."""
        started = time.monotonic()
        input_rows = messages.count()
        return self.store_batch(self.check(self._unstored(messages.dropDuplicates(["record_id"]))), input_rows, batch_id, started)

    def _unstored(self, messages: DataFrame) -> DataFrame:
        """Messages that no earlier job stored.

        Record IDs grow with the topic, so the range of the messages' IDs keeps
        nearly all earlier files from being read.
        """
        if self.stored_elsewhere is None:
            return messages
        low, high = messages.agg(F.min("record_id"), F.max("record_id")).first()
        stored = self.stored_elsewhere.select("record_id").where(F.col("record_id").between(low, high))
        return messages.join(stored, "record_id", "left_anti").select(*messages.columns)

    def _foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            input_rows = batch.where(~F.col("_first")).count()
            firsts = batch.where(F.col("_first")).drop("_first")
            self.store_batch(self.check(self._unstored(firsts)), input_rows, batch_id, started)
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Start the streaming ingest.

        A checkpoint location is required.  If stores already hold batches
        but the checkpoint is missing, the job refuses to start, because batch
        IDs would restart at 0 and overwrite them.
        """
        if not checkpoint:
            raise ValueError("the ingest stream needs a checkpoint location")
        has_checkpoint = path_exists(self.spark, f"{checkpoint.rstrip('/')}/offsets")
        stored = [b for b in self.stores.stored_batches(self.spark, "audit") if b != SEED_BATCH]
        if stored and not has_checkpoint:
            raise RuntimeError("stores hold batches but the checkpoint is missing; refusing to start")

        self.stores.init(self.spark)
        firsts = stream.dropDuplicates(["record_id"]).withColumn("_first", F.lit(True))
        arrivals = stream.select("record_id", F.lit(False).alias("_first"))
        tagged = firsts.unionByName(arrivals, allowMissingColumns=True)
        writer = (tagged.writeStream.foreachBatch(self._foreach_batch)
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "2 seconds"})))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    # --- Readers -------------------------------------------------------------------------------

    def audit(self) -> DataFrame:
        return self.stores.read_committed(self.spark, "audit").select(*AUDIT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rejected messages, without those that a later batch ingested."""
        held = self.stores.read_committed(self.spark, "quarantine").select(*QUARANTINE_COLUMNS)
        return held.join(self.stores.read_committed(self.spark, "released").select("record_id"), "record_id", "left_anti")

    def outcomes(self) -> DataFrame:
        """Each store's outcome in every attempt at every batch: ``batch_id``, ``attempt``, ``sink``, ``outcome``."""
        committed = self.metrics().select("batch_id", "attempt", F.explode(F.from_json("sink_outcomes", "map<string,string>")).alias("sink", "outcome"))
        return committed.unionByName(self.stores.read_attempts(self.spark))

    def registry_table(self) -> DataFrame:
        minted = self.stores.read_committed(self.spark, "registry").select(*KEY, "patient_id")
        return self.registry.unionByName(minted)

    def public(self, stored_public: DataFrame | None = None) -> DataFrame:
        """The public table: one row per patient, latest colour (or first, if configured).

        With ``stored_public`` the stored table is the base and patients seen by
        the job take their new colour.
        """
        from tessera.operators.history import first_public, rebuild_public, upsert_public

        log_rows = self.stores.read_committed(self.spark, "public").select(*PUBLIC_LOG_COLUMNS)
        latest = first_public(log_rows) if self.config.first_wins_public else rebuild_public(log_rows)
        if stored_public is None:
            return latest
        if self.config.first_wins_public:
            return upsert_public(latest, stored_public.select("patient_id", "favorite_color"))
        return upsert_public(stored_public, latest)

    def metrics(self) -> DataFrame:
        return self.stores.read_all(self.spark, "metrics")
