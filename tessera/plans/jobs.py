"""Named jobs over the intake tables.

Every job takes a session and the folder that holds the tables
(``intake_messages``, ``patient_registry``, ``registry_imports``,
``audit_history``, ``public_records``, ``producer_acks``; one Parquet dataset
each) and returns a DataFrame.  Jobs that must write (stores, compaction,
streams) write under a fresh folder in the cluster's shared checkpoint folder
and return what they read back.  Parameters have the documented defaults and
can be passed as keywords.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import TEST_ID_KEY, IngestConfig
from tessera.functions.times import utc_ts
from tessera.operators import history, identity, merging, monitoring, privacy, quality, records
from tessera.session import fresh_dir, materialize, shared_dir
from tessera.sources import stores as store_io
from tessera.sources.stream import land_messages, publish_messages as encode_messages, read_file_stream
from tessera.sources.tables import read_table, table_path
from tessera.streaming import aggregates
from tessera.streaming.history_table import HistoryTable
from tessera.streaming.ingest import FIRST_REPLAY, IngestJob
from tessera.streaming.public_table import PublicTable

LOOKUP_NAME = "Quorra Vendelmast"
LOOKUP_DOB = date(1958, 11, 23)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _messages(spark, tables_dir):
    return _t(spark, tables_dir, "intake_messages")


def _registry(spark, tables_dir):
    return _t(spark, tables_dir, "patient_registry")


def _valid(spark, tables_dir):
    return records.valid_records(_messages(spark, tables_dir))


PUBLIC_LOG = ("record_id", "ingest_ts", "favorite_color", "patient_id")


def _compacted(spark, tables_dir, columns=None):
    return history.compact_audit_history(_t(spark, tables_dir, "audit_history"), columns)


def _public_log(spark, tables_dir, *extra):
    return _compacted(spark, tables_dir, (*PUBLIC_LOG, *extra))


def _rebuilt(spark, tables_dir):
    return history.rebuild_public(_public_log(spark, tables_dir))


# --- Messages and validation -------------------------------------------------------------

def decode_payload(spark, tables_dir):
    """Message bytes as UTF-8 text, null when invalid; one row per record."""
    return records.decode_payload(_messages(spark, tables_dir))


def extract_fields(spark, tables_dir):
    """The case-sensitive fields name, DOB and favorite_color as text, with a malformed flag."""
    return records.extract_fields(_messages(spark, tables_dir))


def coerce_types(spark, tables_dir):
    """Well-formed messages with a strict date of birth."""
    return records.coerce_types(_messages(spark, tables_dir))


def validate_records(spark, tables_dir):
    """Every record with its reject reason (null when valid)."""
    return records.validate_records(_messages(spark, tables_dir))


def valid_records(spark, tables_dir):
    """The valid patient records, typed, one per record."""
    return _valid(spark, tables_dir)


def quarantine_messages(spark, tables_dir):
    """Rejected messages, bytes unchanged, with their reason."""
    return records.quarantine_messages(_messages(spark, tables_dir))


def reject_reason_counts(spark, tables_dir):
    """Rejected records per UTC day and reason."""
    return records.reject_reason_counts(_messages(spark, tables_dir))


def dedupe_messages(spark, tables_dir):
    """One row per record: redelivered copies removed."""
    return records.dedupe_messages(_messages(spark, tables_dir))


def duplicate_deliveries(spark, tables_dir):
    """Records delivered more than once, with their copy count."""
    return records.duplicate_deliveries(_messages(spark, tables_dir))


def message_fields(spark, tables_dir):
    """Which top-level fields producers send, how often and since when."""
    return records.message_fields(_messages(spark, tables_dir))


def validate_with_color_limit(spark, tables_dir, limit: int = 20):
    """Records whose reject reason changes under a different colour limit."""
    return records.validate_with_color_limit(_messages(spark, tables_dir), limit)


# --- Identities ----------------------------------------------------------------------------

def distinct_identities(spark, tables_dir):
    """Distinct exact identities of the valid records, with record counts."""
    return identity.distinct_identities(_valid(spark, tables_dir))


def lookup_registry(spark, tables_dir):
    """Registry rows of identities present among the valid records."""
    return identity.lookup_registry(_registry(spark, tables_dir), _valid(spark, tables_dir))


def match_identities(spark, tables_dir):
    """Each valid record with its registry ID or null."""
    return (identity.match_identities(_valid(spark, tables_dir), _registry(spark, tables_dir))
            .select("record_id", "name", "dob", "favorite_color", "patient_id"))


def new_patient_records(spark, tables_dir):
    """Valid records of people not yet registered."""
    return identity.new_patient_records(_valid(spark, tables_dir), _registry(spark, tables_dir))


def known_patient_records(spark, tables_dir):
    """Valid records of registered people: ID and colour only."""
    return identity.known_patient_records(_valid(spark, tables_dir), _registry(spark, tables_dir))


def find_patient(spark, tables_dir, name: str = LOOKUP_NAME, dob: date = LOOKUP_DOB):
    """One identity's registry row, or none."""
    return identity.find_patient(_registry(spark, tables_dir), name, dob)


def keyed_patient_ids(spark, tables_dir, key: str = TEST_ID_KEY):
    """Repeatable keyed IDs for the new identities."""
    return identity.keyed_patient_ids(_valid(spark, tables_dir), _registry(spark, tables_dir), key)


def new_identities_per_day(spark, tables_dir):
    """New identities per UTC day of their first valid record."""
    return identity.new_identities_per_day(_valid(spark, tables_dir), _registry(spark, tables_dir))


def _registry_job(spark, tables_dir, config: IngestConfig, purpose: str) -> IngestJob:
    stores = store_io.Stores(fresh_dir(spark, purpose))
    return IngestJob(spark, _registry(spark, tables_dir), stores, config)


def resolve_identities(spark, tables_dir):
    """Get-or-create with random IDs: stored IDs reused, one new ID per new person.

    New IDs are written to a registry store and read back before they are
    attached, so recomputing the result cannot change them.  The store is
    kept per input folder under the shared folder, and each run adds one
    registry batch: a replay finds every identity it minted before and mints
    nothing again.  One run at a time may write a given store.
    """
    import hashlib

    folder = hashlib.sha256(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    # The configured folder itself: Spark's current checkpoint folder is a new one after each restart.
    shared = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    stores = store_io.Stores(f"{shared.rstrip('/')}/resolve-{folder}")
    job = IngestJob(spark, _registry(spark, tables_dir), stores, IngestConfig())
    batch_id = max(stores.stored_batches(spark, "registry"), default=-1) + 1
    resolved, _ = job.resolve(_valid(spark, tables_dir), batch_id)
    return resolved.select("record_id", "name", "dob", "patient_id")


def append_registry(spark, tables_dir, key: str = TEST_ID_KEY):
    """The registry after storing the topic's new identities (keyed IDs)."""
    job = _registry_job(spark, tables_dir, IngestConfig(id_mode="keyed", id_key=key), "registry")
    job.resolve(_valid(spark, tables_dir), 0)
    minted = (spark.read.schema(store_io.REGISTRY_SCHEMA)
              .parquet(job.stores.batch_path("registry", 0)))
    return _registry(spark, tables_dir).select("name", "dob", "patient_id").unionByName(minted)


def seed_registry(spark, tables_dir):
    """Load import rows into the registry; stored rows win; skipped rows are reported."""
    registry = _registry(spark, tables_dir)
    imports = _t(spark, tables_dir, "registry_imports")
    stores = store_io.Stores(fresh_dir(spark, "seed"))
    stores.write_batch(identity.imported_identities(registry, imports), "registry", store_io.SEED_BATCH)
    identity.invalid_import_rows(imports).write.mode("overwrite").parquet(stores.path("registry_rejects"))
    stored_new = (spark.read.schema(store_io.REGISTRY_SCHEMA)
                  .parquet(stores.batch_path("registry", store_io.SEED_BATCH)))
    return registry.select("name", "dob", "patient_id").unionByName(stored_new)


def invalid_import_rows(spark, tables_dir):
    """Import rows that cannot be loaded, with the reason."""
    return identity.invalid_import_rows(_t(spark, tables_dir, "registry_imports"))


def recover_registry(spark, tables_dir, compacted: DataFrame | None = None):
    """Add the identities that only the audit store knows to the registry, with their first ID.

    ``compacted`` is the compacted audit store, if the caller has it already.
    """
    registry = _registry(spark, tables_dir)
    if compacted is None:
        compacted = _compacted(spark, tables_dir, ("record_id", "name", "dob", "patient_id", "committed_ts"))
    lost = identity.lost_identities(registry, compacted)
    return registry.select(*lost.columns).unionByName(materialize(lost, "registry-recovered"))


def registry_merge_plan(spark, tables_dir):
    """For people registered as several identities: the ID to keep and the records affected."""
    return merging.registry_merge_plan(_registry(spark, tables_dir), _compacted(spark, tables_dir, ("record_id", "name", "dob", "patient_id")))


def merge_patients(spark, tables_dir):
    """Carry out the merge plan in the registry, the audit store and the public table; return the public table.

    All tables are published together, with the replaced IDs beside them.
    """
    plan = materialize(registry_merge_plan(spark, tables_dir), "merge-plan")
    version = store_io.StoreVersion(spark, fresh_dir(spark, "merged"))
    version.write("replaced_ids", merging.replaced_ids(plan.where("repoint")))
    version.write("registry", merging.merged_registry(_registry(spark, tables_dir), plan))
    audit = version.write("audit", merging.merged_audit(_compacted(spark, tables_dir), plan))
    public = version.write("public", merging.merged_public(_t(spark, tables_dir, "public_records"), audit, plan))
    version.publish()
    return public


def registry_import_conflicts(spark, tables_dir):
    """Accepted import rows that bring a different ID for a stored identity."""
    return identity.registry_import_conflicts(_registry(spark, tables_dir),
                                              _t(spark, tables_dir, "registry_imports"))


# --- Registry and store quality ---------------------------------------------------------

def shared_patient_ids(spark, tables_dir):
    """Registry IDs held by two or more identities (merged people)."""
    return quality.shared_patient_ids(_registry(spark, tables_dir))


def registry_key_violations(spark, tables_dir):
    """Identities occurring more than once across the registry and the import rows."""
    return quality.registry_key_violations(_registry(spark, tables_dir),
                                           _t(spark, tables_dir, "registry_imports"))


def audit_key_violations(spark, tables_dir):
    """Records stored more than once in the audit store, and whether the copies differ."""
    return quality.audit_key_violations(_t(spark, tables_dir, "audit_history"))


def unused_registrations(spark, tables_dir):
    """Registered identities with no stored record."""
    return quality.unused_registrations(_registry(spark, tables_dir), _compacted(spark, tables_dir, ("record_id", "name", "dob")))


def audit_identity_conflicts(spark, tables_dir):
    """Identities stored under more than one patient ID."""
    return quality.audit_identity_conflicts(_compacted(spark, tables_dir, ("record_id", "name", "dob", "patient_id")))


def possible_duplicate_identities(spark, tables_dir):
    """Registry groups of one birth date whose names match after case, space and Unicode normalisation."""
    return quality.possible_duplicate_identities(_registry(spark, tables_dir))


def near_duplicate_names(spark, tables_dir):
    """Pairs of registered identities with one birth date whose names are one edit apart."""
    return quality.near_duplicate_names(_registry(spark, tables_dir))


def identity_clusters(spark, tables_dir):
    """Identities linked through shared IDs or normalised names, grouped into components."""
    return quality.identity_clusters(_registry(spark, tables_dir), _t(spark, tables_dir, "registry_imports"))


def check_consistency(spark, tables_dir):
    """Public-table violations against the registry and the audit store."""
    compacted = _public_log(spark, tables_dir)
    return quality.check_consistency(_registry(spark, tables_dir), compacted,
                                     _t(spark, tables_dir, "public_records"),
                                     history.rebuild_public(compacted))


# --- Audit history ------------------------------------------------------------------------

def compact_audit_history(spark, tables_dir):
    """Rewrite the audit store with one row per record, in fewer, larger files."""
    target = fresh_dir(spark, "audit-compacted")
    return history.rewrite_compacted(spark, _t(spark, tables_dir, "audit_history"), target)


def rebuild_public(spark, tables_dir):
    """The public table rebuilt from the audit store: latest colour per patient."""
    return _rebuilt(spark, tables_dir)


def first_public(spark, tables_dir):
    """First-wins public table: each patient keeps the colour of their first record."""
    return history.first_public(_public_log(spark, tables_dir))


def upsert_public(spark, tables_dir):
    """Merge the latest colours into the stored public table, published as a whole new version."""
    merged = history.upsert_public(_t(spark, tables_dir, "public_records"), _rebuilt(spark, tables_dir))
    return store_io.publish_version(spark, merged, fresh_dir(spark, "public-versions"))


def patients_by_color(spark, tables_dir):
    """Patients per current colour in the rebuilt public table."""
    return privacy.patients_by_color(_rebuilt(spark, tables_dir))


def small_color_groups(spark, tables_dir, k: int = 5):
    """Colour groups with fewer than ``k`` patients, which could single people out."""
    return privacy.small_color_groups(_rebuilt(spark, tables_dir), k)


def sample_public_rows(spark, tables_dir, n: int = 5):
    """The ``n`` rebuilt public rows with the smallest IDs, public columns only."""
    return privacy.sample_public_rows(_rebuilt(spark, tables_dir), n)


def anonymize_records(spark, tables_dir):
    """Stored records with only ID, colour and record order, for the public log."""
    return privacy.anonymize_records(_public_log(spark, tables_dir))


def review_sample(spark, tables_dir, fraction: float = 0.01, seed: int = 7):
    """A repeatable random sample of stored records for manual review."""
    return privacy.review_sample(_compacted(spark, tables_dir), fraction, seed).select(
        "record_id", "ingest_ts", "name", "dob", "favorite_color", "patient_id")


def reidentify_patients(spark, tables_dir):
    """Public rows mapped back to identities through the registry (authorised use)."""
    return privacy.reidentify_patients(_t(spark, tables_dir, "public_records"), _registry(spark, tables_dir))


def version_history(spark, tables_dir):
    """Colour versions per patient with half-open validity periods."""
    return history.version_history(_public_log(spark, tables_dir))


def snapshot_as_of(spark, tables_dir, at: str = "2024-03-01 00:00:00"):
    """Each patient's colour as it stood at one moment."""
    return history.snapshot_as_of(_public_log(spark, tables_dir), utc_ts(at))


def snapshot_diff(spark, tables_dir, t1: str = "2024-02-29 00:00:00", t2: str = "2024-03-03 00:00:00"):
    """Patients whose colour changed between two moments, or who first appeared between them."""
    return history.snapshot_diff(_public_log(spark, tables_dir), utc_ts(t1), utc_ts(t2))


def snapshot_revisions(spark, tables_dir, first: str = "2024-02-27 00:00:00", days: int = 7):
    """Patients whose colour at a past midnight was revised by records stored later."""
    return history.snapshot_revisions(_public_log(spark, tables_dir, "committed_ts"), utc_ts(first), days)


def public_change_feed(spark, tables_dir):
    """The changes each ingest batch made to the public table."""
    return history.public_change_feed(_public_log(spark, tables_dir, "batch_id"))


def linkable_patients(spark, tables_dir, k: int = 5, first: str = "2024-02-27 00:00:00", days: int = 7):
    """Patients whose colours over the daily snapshots are shared by fewer than ``k`` patients."""
    return history.linkable_patients(_public_log(spark, tables_dir), utc_ts(first), days, k)


def daily_color_counts(spark, tables_dir, first: str = "2024-02-27 00:00:00", days: int = 7):
    """Patients per colour at each midnight of the stored week."""
    return history.daily_color_counts(_public_log(spark, tables_dir), utc_ts(first), days)


def public_as_of_batch(spark, tables_dir, batch_id: int = 150000):
    """The public table as the ingest job had stored it after one batch."""
    return history.public_as_of_batch(_public_log(spark, tables_dir, "batch_id"), batch_id)


def color_transition_counts(spark, tables_dir):
    """How often patients move from one colour to another."""
    return history.color_transition_counts(_public_log(spark, tables_dir))


def most_changed_patients(spark, tables_dir):
    """The ten patients with the most colour versions."""
    return history.most_changed_patients(_public_log(spark, tables_dir))


def patient_activity_summary(spark, tables_dir):
    """Per patient: first and last record time, records and distinct colours."""
    return history.patient_activity_summary(_public_log(spark, tables_dir))


def patient_audit_trail(spark, tables_dir, name: str = LOOKUP_NAME, dob: date = LOOKUP_DOB):
    """All stored records of one registered identity's patient ID."""
    return history.patient_audit_trail(_compacted(spark, tables_dir), _registry(spark, tables_dir), name, dob)


def publish_messages(spark, tables_dir):
    """Stored records encoded as topic messages, written as files a stream can read, read back."""
    folder = fresh_dir(spark, "published")
    encode_messages(_compacted(spark, tables_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


# --- Monitoring ----------------------------------------------------------------------------

def reconcile_counts(spark, tables_dir):
    """Rows and distinct keys per table, and the producer's acknowledged offsets."""
    names = ("intake_messages", "audit_history", "patient_registry", "public_records", "producer_acks")
    return monitoring.reconcile_counts({n: _t(spark, tables_dir, n) for n in names})


def check_availability(spark, tables_dir, limit_seconds: float = 5.0):
    """Sends by outcome (on time, late, missing, failed) with the worst delay."""
    return monitoring.check_availability(_t(spark, tables_dir, "producer_acks"),
                                         _t(spark, tables_dir, "audit_history"), limit_seconds)


def throughput_per_minute(spark, tables_dir):
    """Records first committed per UTC minute."""
    return monitoring.throughput_per_minute(_compacted(spark, tables_dir, ("record_id", "committed_ts")))


def latency_by_hour(spark, tables_dir):
    """Per UTC hour of ingest: records later than 2 s to become queryable, and the worst latency."""
    return monitoring.latency_by_hour(_compacted(spark, tables_dir, ("record_id", "ingest_ts", "committed_ts")))


def batch_commit_latency(spark, tables_dir):
    """Per stored batch: records, commits (replays), first commit and the oldest record's wait."""
    return monitoring.batch_commit_latency(_t(spark, tables_dir, "audit_history"))


def ingest_lag_by_batch(spark, tables_dir):
    """Percentiles of the delay from producer to commit for each micro-batch."""
    return monitoring.ingest_lag_by_batch(_compacted(spark, tables_dir, ("record_id", "ingest_ts", "batch_id", "committed_ts")))


def public_freshness(spark, tables_dir):
    """How far each patient's public colour lags behind the audit store."""
    return monitoring.public_freshness(_public_log(spark, tables_dir), _t(spark, tables_dir, "public_records"))


def registrations_per_day(spark, tables_dir):
    """Registry rows per UTC day of registration."""
    return monitoring.registrations_per_day(_registry(spark, tables_dir))


def offset_gaps(spark, tables_dir):
    """Runs of topic offsets missing from the audit store, per partition."""
    return monitoring.offset_gaps(_t(spark, tables_dir, "audit_history"))


def out_of_order_messages(spark, tables_dir):
    """Messages stamped earlier than some smaller offset of their partition."""
    return monitoring.out_of_order_messages(_messages(spark, tables_dir))


def data_volume_per_minute(spark, tables_dir):
    """Delivered messages and payload bytes per UTC minute."""
    return monitoring.data_volume_per_minute(_messages(spark, tables_dir))


def peak_minutes(spark, tables_dir):
    """The ten busiest minutes of the topic by distinct records."""
    return monitoring.peak_minutes(_messages(spark, tables_dir))


def top_senders(spark, tables_dir):
    """The ten identities with the most valid records, with their share."""
    return monitoring.top_senders(_valid(spark, tables_dir))


def burst_senders(spark, tables_dir):
    """Identities with more than 20 valid records in one ten-minute window."""
    return monitoring.burst_senders(_valid(spark, tables_dir))


def distinct_identities_per_day(spark, tables_dir):
    """Exact distinct identities and records per UTC day."""
    return monitoring.distinct_identities_per_day(_valid(spark, tables_dir))


def _checked_valid(spark, tables_dir):
    checked = records.check_messages(_messages(spark, tables_dir))
    return checked.where(F.col("reject_reason").isNull())


def approx_distinct_identities_per_day(spark, tables_dir):
    """Estimated distinct identities per UTC day (HyperLogLog)."""
    return monitoring.approx_distinct_identities_per_day(_checked_valid(spark, tables_dir))


def approx_color_frequencies(spark, tables_dir):
    """The ten most frequent colours with their record counts."""
    return monitoring.approx_color_frequencies(_valid(spark, tables_dir))


def approx_ack_latency_quantiles(spark, tables_dir):
    """Per day: successful sends and estimated acknowledgement latency quantiles."""
    return monitoring.approx_ack_latency_quantiles(_t(spark, tables_dir, "producer_acks"))


# --- Streaming --------------------------------------------------------------------------------

def _topic_stream(spark, tables_dir, segments: int | None, work: str):
    """The topic as a file stream: the table itself, or ``segments`` landed files, one per batch."""
    if segments:
        landing = f"{work}/topic"
        land_messages(_messages(spark, tables_dir), landing, segments)
        return read_file_stream(spark, landing, glob="*.parquet", max_files_per_trigger=1)
    path = table_path(tables_dir, "intake_messages")
    if store_io.path_is_dir(spark, path):
        return read_file_stream(spark, path, glob="*.parquet")
    folder, name = path.rsplit("/", 1)
    return read_file_stream(spark, folder, glob=name)


def run_ingest_stream(spark, tables_dir, segments: int | None = None,
                      config: IngestConfig | None = None, fault=None,
                      work: str | None = None, topic: str | None = None,
                      public_base: DataFrame | None = None,
                      history_base: DataFrame | None = None,
                      registry: DataFrame | None = None,
                      stored_elsewhere: DataFrame | None = None) -> IngestJob:
    """Run the streaming ingest over the whole topic until it is consumed; return the job.

    ``topic`` names a folder of already landed segment files to stream, one
    per micro-batch.  Otherwise the table's own files are streamed; ``segments``
    copies a small table into that many files first, to see several batches.
    With ``public_base`` the job also keeps a stored public table that starts
    as ``public_base``, and with ``history_base`` a stored version history that
    starts with those records.  ``registry`` replaces the stored registry, and
    records ``stored_elsewhere`` aren't ingested again.
    """
    work = work or fresh_dir(spark, "ingest")
    config = config or IngestConfig(id_mode="keyed", id_key=TEST_ID_KEY)
    public = PublicTable(spark, f"{work}/public", f"{work}/public-private", public_base) if public_base is not None else None
    versions = HistoryTable(spark, f"{work}/history", history_base) if history_base is not None else None
    job = IngestJob(spark, registry if registry is not None else _registry(spark, tables_dir), store_io.Stores(f"{work}/stores"),
                    config, fault, public, versions, stored_elsewhere)
    if topic:
        stream = read_file_stream(spark, topic, glob="*.parquet", max_files_per_trigger=1)
    else:
        stream = _topic_stream(spark, tables_dir, segments, work)
    query = job.start(stream, f"{work}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    if public:
        job.publish_public()
    if versions:
        job.publish_history()
    return job


def ingest_stream(spark, tables_dir):
    """The whole ingest job as a stream; returns the final audit store."""
    return run_ingest_stream(spark, tables_dir).audit()


def batch_metrics(spark, tables_dir):
    """Per-batch counts and timings of the streaming ingest."""
    return run_ingest_stream(spark, tables_dir).metrics().select(
        "batch_id", "input_rows", "valid_rows", "quarantined_rows", "duplicate_rows",
        "new_identities", "duration_ms")


def fan_out_outcomes(spark, tables_dir):
    """Each store's outcome in every attempt at every batch, failures included."""
    return run_ingest_stream(spark, tables_dir).outcomes()


def redeliver_failed_batches(spark, tables_dir, refused: int = 1, segments: int | None = None):
    """Ingest while the public store refuses its first ``refused`` batches, deliver them later, return the public table."""

    def outage(batch_id: int, step: str) -> None:
        if step == "public opened" and batch_id < refused:
            raise OSError("the public store accepts no writes")

    config = IngestConfig(id_mode="keyed", id_key=TEST_ID_KEY, tolerated_sinks=("public",))
    job = run_ingest_stream(spark, tables_dir, segments, config, outage)
    job.fault = None
    job.redeliver()
    return job.public()


def quarantine_replay(spark, tables_dir, limit: int = 20):
    """Ingest the topic, then replay its quarantine under a wider colour limit; return the records added."""
    job = run_ingest_stream(spark, tables_dir)
    job.config = IngestConfig(id_mode="keyed", id_key=TEST_ID_KEY, color_limit=limit)
    job.replay_quarantine()
    return job.stores.read_committed(spark, "audit").where(F.col("batch_id") >= FIRST_REPLAY).drop("batch_id")


def maintain_public_table(spark, tables_dir, segments: int | None = None):
    """Keep a stored public table current while the topic is ingested; return it after the last message."""
    return run_ingest_stream(spark, tables_dir, segments, public_base=_t(spark, tables_dir, "public_records")).public_table.read()


def maintain_version_history(spark, tables_dir, segments: int | None = None):
    """Keep the stored version history current while the topic is ingested; return it after the last message."""
    # In record order, so that a batch reads only the files that its record IDs and times can touch.
    earlier = materialize(_public_log(spark, tables_dir).repartitionByRange("record_id"), "earlier-records")
    return run_ingest_stream(spark, tables_dir, segments, history_base=earlier, stored_elsewhere=earlier).history_table.read()


def take_over_stores(spark, tables_dir, segments: int | None = None):
    """Take over an earlier job's stores: repair the registry, load the imports, ingest the topic; return the public table."""
    return spark.read.parquet(f"{take_over(spark, tables_dir, fresh_dir(spark, 'taken-over'), segments)}/public_records")


def take_over(spark, tables_dir, root: str, segments: int | None = None) -> str:
    """Carry out ``take_over_stores`` and publish its tables together; return their folder.

    ``patient_registry``, ``audit_history`` and ``public_records`` replace the
    earlier ones.  ``quarantine`` and ``registry_rejects`` hold the messages
    and import rows that were refused.  The recovered and imported identities
    are stored before the first message is resolved.
    """
    imports = _t(spark, tables_dir, "registry_imports")
    earlier = materialize(_compacted(spark, tables_dir).repartitionByRange("record_id"), "earlier-records")
    known = recover_registry(spark, tables_dir, earlier)
    imported = materialize(identity.imported_identities(known, imports).withColumn("registered_ts", F.current_timestamp()), "imported-identities")
    known = known.unionByName(imported)
    job = run_ingest_stream(spark, tables_dir, segments, registry=known, stored_elsewhere=earlier)

    version = store_io.StoreVersion(spark, root)
    minted = job.stores.read_committed(spark, "registry").select("name", "dob", "patient_id", F.current_timestamp().alias("registered_ts"))
    version.write("patient_registry", known.unionByName(minted))
    last = earlier.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    ingested = (job.stores.read_committed(spark, "audit").withColumn("batch_id", F.col("batch_id") + (last + 1))
                .withColumn("committed_ts", F.current_timestamp()))
    audit = version.write("audit_history", earlier.unionByName(ingested))
    version.write("quarantine", job.quarantine())
    version.write("registry_rejects", identity.invalid_import_rows(imports))
    # A stored colour counts only for patients without records: its row has no time, so any record is later.
    stored = _t(spark, tables_dir, "public_records").select("patient_id", "favorite_color")
    version.write("public_records", history.rebuild_public(
        audit.select("patient_id", "favorite_color", *history.ORDER).unionByName(stored, allowMissingColumns=True)))
    version.publish()
    return version.path


def stream_public_latest(spark, tables_dir):
    """The public table kept by the stream: latest colour per patient."""
    return run_ingest_stream(spark, tables_dir).public()


class _StopAfter:
    """Fault hook: fail once, after a chosen write of a chosen batch."""

    def __init__(self, batch_id: int, step: str) -> None:
        self.batch_id, self.step, self.fired = batch_id, step, False

    def __call__(self, batch_id: int, step: str) -> None:
        if not self.fired and batch_id == self.batch_id and step == self.step:
            self.fired = True
            raise RuntimeError(f"stopped after {step} of batch {batch_id}")


def resume_ingest(spark, tables_dir, segments: int | None = None, fail_batch: int = 0, fail_step: str = "registry"):
    """Stop the ingest between two writes of a batch, restart on the same checkpoint, finish."""
    work = fresh_dir(spark, "resume")
    config = IngestConfig(id_mode="keyed", id_key=TEST_ID_KEY)
    stop = _StopAfter(fail_batch, fail_step)
    try:
        run_ingest_stream(spark, tables_dir, segments, config, stop, work)
    except Exception:
        if not stop.fired:
            raise
    job = IngestJob(spark, _registry(spark, tables_dir), store_io.Stores(f"{work}/stores"), config)
    stream = (read_file_stream(spark, f"{work}/topic", glob="*.parquet", max_files_per_trigger=1) if segments
              else _topic_stream(spark, tables_dir, None, work))
    job.start(stream, f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return job.audit()


def ingest_backfill(spark, tables_dir):
    """The ingest job over the whole topic as one bounded batch, on top of the stored public table."""
    work = fresh_dir(spark, "backfill")
    job = IngestJob(spark, _registry(spark, tables_dir), store_io.Stores(f"{work}/stores"),
                    IngestConfig(id_mode="keyed", id_key=TEST_ID_KEY))
    job.run_bounded(_messages(spark, tables_dir), 0)
    return job.public(stored_public=_t(spark, tables_dir, "public_records"))


def _run_update_stream(spark, tables_dir, build, keys, segments: int | None = None):
    work = fresh_dir(spark, "stream")
    stream = _topic_stream(spark, tables_dir, segments, work)
    query = aggregates.start_update_stream(build(stream), f"{work}/changes", f"{work}/checkpoint",
                                           trigger={"availableNow": True})
    query.awaitTermination()
    if not store_io.list_subdirs(spark, f"{work}/changes"):
        return None
    return aggregates.current_table(spark, f"{work}/changes", keys)


def stream_records_per_minute(spark, tables_dir):
    """Running distinct valid records per UTC minute, from checkpointed stream state."""
    return _run_update_stream(spark, tables_dir, aggregates.records_per_minute, ["minute"])


def stream_quarantine_counts(spark, tables_dir):
    """Running distinct rejected records per reason."""
    return _run_update_stream(spark, tables_dir, aggregates.quarantine_counts, ["reject_reason"])


def stream_new_identities_per_hour(spark, tables_dir):
    """Running count of new identities per UTC hour of their first valid record."""
    registry = _registry(spark, tables_dir)
    firsts = _run_update_stream(
        spark, tables_dir,
        lambda s: aggregates.first_records_of_new_identities(s, registry), ["name", "dob"])
    return aggregates.new_identities_per_hour(firsts)


def stream_dedupe_messages(spark, tables_dir):
    """Each record once, as the stream first saw it; later copies dropped."""
    work = fresh_dir(spark, "dedupe")
    stream = _topic_stream(spark, tables_dir, None, work)
    query = aggregates.start_append_stream(aggregates.dedupe_stream(stream), f"{work}/out",
                                           f"{work}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def acceptance_test(spark, tables_dir, target_records: int = 1_000_000, ingest_seconds: float = 60.0,
                    visible_seconds: float = 5.0):
    """Ingest the topic as a stream and compare measured rates with the stated targets.

    Reports records per second, the time to ingest ``target_records`` at that
    rate, and the wait between the last batch's audit write and the moment its
    rows were readable.
    """
    import time

    started = time.monotonic()
    job = run_ingest_stream(spark, tables_dir)
    elapsed = time.monotonic() - started
    probe = time.monotonic()
    stored = job.audit().count()
    visible = time.monotonic() - probe
    rate = stored / elapsed if elapsed > 0 else 0.0
    projected = target_records / rate if rate > 0 else float("inf")
    rows = [("records_stored", float(stored), None, None),
            ("records_per_second", rate, None, None),
            ("seconds_for_target", projected, ingest_seconds, projected <= ingest_seconds),
            ("query_after_write_seconds", visible, visible_seconds, visible <= visible_seconds)]
    return spark.createDataFrame(rows, "check string, measured double, target double, passed boolean")
