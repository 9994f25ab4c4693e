"""The streaming ingest: results, batch independence, recovery, metrics and running aggregates."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.config import IngestConfig
from tessera.plans import jobs
from tessera.sources.stores import Stores
from tessera.streaming.ingest import IngestJob

from . import intake_reference as ref
from .helpers import assert_same_rows, spark_rows
from .test_identity import py_keyed

AUDIT = ["record_id", "ingest_ts", "name", "dob", "favorite_color", "patient_id"]
KEYED = IngestConfig(id_mode="keyed", id_key="fixture-key")


def _expected(tables_dir):
    checked = ref.checked(tables_dir)
    reg = ref.registry(tables_dir)
    audit = []
    for rid, e in checked.items():
        if e[-1] is None:
            key = (e[3], e[6])
            audit.append((rid, e[0], e[3], e[6], e[5], reg.get(key) or py_keyed(*key)))
    return tables_dir, checked, reg, audit


@pytest.fixture(scope="module")
def expected(data_root):
    return _expected(f"{data_root}/sf0.001")


def test_stream_audit_on_odd_rows(spark, data_root, workdir):
    tables_dir, checked, reg, audit = _expected(f"{data_root}/odd")
    job = _run(spark, tables_dir, workdir, 2)
    assert_same_rows(spark_rows(job.audit(), AUDIT), audit, "audit")
    assert job.quarantine().count() == sum(1 for e in checked.values() if e[-1] is not None)


def _run(spark, tables_dir, workdir, segments, config=KEYED, fault=None):
    return jobs.run_ingest_stream(spark, tables_dir, segments, config, fault, work=workdir)


def test_stream_audit_matches_rules(spark, expected, workdir):
    tables_dir, checked, reg, audit = expected
    job = _run(spark, tables_dir, workdir, 3)
    assert_same_rows(spark_rows(job.audit(), AUDIT), audit, "audit")
    quarantine = spark_rows(job.quarantine(), ["record_id", "reject_reason"])
    assert_same_rows(quarantine, [(rid, e[-1]) for rid, e in checked.items() if e[-1] is not None])
    registry = spark_rows(job.registry_table(), ["name", "dob", "patient_id"])
    new = {(r[2], r[3]) for r in audit if (r[2], r[3]) not in reg}
    assert_same_rows(registry, [(*k, v) for k, v in reg.items()] + [(n, d, py_keyed(n, d)) for n, d in new])
    latest = {}
    for rid, ts, _n, _d, color, pid in audit:
        latest[pid] = max(latest.get(pid, (ts, rid, color)), (ts, rid, color), key=lambda t: (t[0], t[1]))
    assert_same_rows(spark_rows(job.public(), ["patient_id", "favorite_color"]),
                     [(pid, v[2]) for pid, v in latest.items()])


def test_batch_cuts_do_not_change_results(spark, expected, data_root):
    import tempfile

    tables_dir = expected[0]
    one = _run(spark, tables_dir, tempfile.mkdtemp(prefix="tessera-test-"), None)
    consolidating = IngestConfig(id_mode="keyed", id_key="fixture-key", consolidate_every=2)
    five = _run(spark, tables_dir, tempfile.mkdtemp(prefix="tessera-test-"), 5, config=consolidating)
    assert five.stores.latest_base(spark, "registry") is not None
    assert five.metrics().count() > 1
    for read in ("audit", "quarantine", "registry_table", "public"):
        a, b = getattr(one, read)(), getattr(five, read)()
        assert_same_rows(spark_rows(a), spark_rows(b.select(*a.columns)), read)


def test_batch_metrics_laws(spark, expected, workdir):
    tables_dir, checked, reg, audit = expected
    job = _run(spark, tables_dir, workdir, 4)
    rows = job.metrics().collect()
    assert len(rows) >= 2
    for r in rows:
        assert r["valid_rows"] + r["quarantined_rows"] + r["duplicate_rows"] == r["input_rows"]
        assert r["duration_ms"] >= 0
    raw = spark.read.parquet(f"{tables_dir}/intake_messages.parquet").count()
    assert sum(r["input_rows"] for r in rows) == raw
    assert sum(r["valid_rows"] for r in rows) == len(audit)
    new = {(a[2], a[3]) for a in audit if (a[2], a[3]) not in reg}
    assert sum(r["new_identities"] for r in rows) == len(new)


@pytest.mark.parametrize("step", ["registry", "audit", "quarantine"])
def test_resume_after_failure_equals_clean_run(spark, expected, workdir, step):
    tables_dir, checked, reg, audit = expected

    class Stop:
        fired = False

        def __call__(self, batch_id, at):
            if not self.fired and batch_id == 1 and at == step:
                self.fired = True
                raise RuntimeError("made-up failure for the test")

    stop = Stop()
    with pytest.raises(Exception):
        _run(spark, tables_dir, workdir, 4, fault=stop)
    assert stop.fired
    stores = Stores(f"{workdir}/stores")
    assert [b for b in stores.stored_batches(spark, "metrics") if b >= 0] == [0]
    job = IngestJob(spark, spark.read.parquet(f"{tables_dir}/patient_registry.parquet"), stores, KEYED)
    from tessera.sources.stream import read_file_stream

    stream = read_file_stream(spark, f"{workdir}/topic", glob="*.parquet", max_files_per_trigger=1)
    job.start(stream, f"{workdir}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert_same_rows(spark_rows(job.audit(), AUDIT), audit, "audit after restart")
    assert job.quarantine().count() == sum(1 for e in checked.values() if e[-1] is not None)
    metrics = job.metrics().collect()
    assert sum(r["input_rows"] for r in metrics) == spark.read.parquet(
        f"{tables_dir}/intake_messages.parquet").count()


def test_random_ids_survive_restart(spark, expected, workdir):
    tables_dir = expected[0]

    class Stop:
        fired = False

        def __call__(self, batch_id, at):
            if not self.fired and batch_id == 2 and at == "registry":
                self.fired = True
                raise RuntimeError("made-up failure for the test")

    stop = Stop()
    with pytest.raises(Exception):
        _run(spark, tables_dir, workdir, 4, config=IngestConfig(), fault=stop)
    stores = Stores(f"{workdir}/stores")
    before = {(r["name"], r["dob"]): r["patient_id"] for r in stores.read_all(spark, "registry").collect()}
    job = IngestJob(spark, spark.read.parquet(f"{tables_dir}/patient_registry.parquet"), stores, IngestConfig())
    from tessera.sources.stream import read_file_stream

    stream = read_file_stream(spark, f"{workdir}/topic", glob="*.parquet", max_files_per_trigger=1)
    job.start(stream, f"{workdir}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    after = {(r["name"], r["dob"]): r["patient_id"] for r in job.registry_table().collect()}
    assert all(after[k] == v for k, v in before.items())
    per_identity = Counter()
    for r in job.audit().select("name", "dob", "patient_id").distinct().collect():
        per_identity[(r["name"], r["dob"])] += 1
    assert set(per_identity.values()) == {1}


def test_refuses_to_start_without_checkpoint(spark, expected, workdir):
    tables_dir = expected[0]
    job = _run(spark, tables_dir, workdir, 2)
    stream = spark.readStream.schema(spark.read.parquet(f"{tables_dir}/intake_messages.parquet").schema) \
        .parquet(f"{workdir}/topic")
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.start(stream, f"{workdir}/other-checkpoint")
    with pytest.raises(ValueError):
        job.start(stream, "")


def test_empty_batch_writes_nothing(spark, expected, workdir):
    tables_dir = expected[0]
    stores = Stores(workdir)
    job = IngestJob(spark, spark.read.parquet(f"{tables_dir}/patient_registry.parquet"), stores, KEYED)
    empty = spark.read.parquet(f"{tables_dir}/intake_messages.parquet").limit(0)
    assert job.store_batch(empty, 0, 7) is None
    assert stores.stored_batches(spark, "audit") == [] and stores.stored_batches(spark, "metrics") == []


def test_sink_failures(spark, expected, workdir):
    tables_dir = expected[0]
    messages = spark.read.parquet(f"{tables_dir}/intake_messages.parquet")

    def broken(batch_id, step):
        if step == "public":
            raise OSError("made-up sink failure for the test")

    stores = Stores(f"{workdir}/a")
    registry = spark.read.parquet(f"{tables_dir}/patient_registry.parquet")
    config = IngestConfig(id_mode="keyed", id_key="k")
    with pytest.raises(Exception, match="sinks failed"):
        IngestJob(spark, registry, stores, config, fault=broken).run_bounded(messages)
    assert stores.stored_batches(spark, "metrics") == []
    replay = IngestJob(spark, registry, stores, config)
    assert '"public": "ok"' in replay.run_bounded(messages)["sink_outcomes"]
    assert replay.public().count() == replay.audit().select("patient_id").distinct().count()


def test_registration_after_minting_wins(spark, expected, workdir):
    tables_dir = expected[0]
    valid = jobs.valid_records(spark, tables_dir).limit(20).persist()
    stores = Stores(f"{workdir}/late")
    empty = spark.read.parquet(f"{tables_dir}/patient_registry.parquet").limit(0)
    IngestJob(spark, empty, stores, IngestConfig()).resolve(valid, 0)
    late = valid.select("name", "dob", F.lit("ffffffff-ffff-4fff-bfff-ffffffffffff").alias("patient_id")).distinct()
    resolved, minted = IngestJob(spark, late, stores, IngestConfig()).resolve(valid, 1)
    assert minted == 0
    assert {r.patient_id for r in resolved.collect()} == {"ffffffff-ffff-4fff-bfff-ffffffffffff"}


def test_backfill_matches_stream_and_stored_public(spark, expected):
    tables_dir, checked, reg, audit = expected
    public = spark_rows(jobs.ingest_backfill(spark, tables_dir), ["patient_id", "favorite_color"])
    stored = dict(spark_rows(spark.read.parquet(f"{tables_dir}/public_records.parquet"),
                             ["patient_id", "favorite_color"]))
    latest = {}
    for rid, ts, _n, _d, color, pid in audit:
        if pid not in latest or (ts, rid) > latest[pid][:2]:
            latest[pid] = (ts, rid, color)
    want = {**stored, **{pid: v[2] for pid, v in latest.items()}}
    assert_same_rows(public, list(want.items()))
    streamed = spark_rows(jobs.stream_public_latest(spark, tables_dir), ["patient_id", "favorite_color"])
    assert_same_rows(streamed, [(pid, v[2]) for pid, v in latest.items()])


def test_running_aggregates_equal_batch_results(spark, expected):
    tables_dir, checked, reg, audit = expected
    per_minute = Counter(e[0].replace(second=0, microsecond=0) for e in checked.values() if e[-1] is None)
    got = spark_rows(jobs.stream_records_per_minute(spark, tables_dir), ["minute", "records"])
    assert_same_rows(got, list(per_minute.items()))
    reasons = Counter(e[-1] for e in checked.values() if e[-1] is not None)
    got = spark_rows(jobs.stream_quarantine_counts(spark, tables_dir), ["reject_reason", "messages"])
    assert_same_rows(got, list(reasons.items()))
    first = {}
    for rid, e in checked.items():
        key = (e[3], e[6])
        if e[-1] is None and key not in reg:
            first[key] = min(first.get(key, (e[0], rid)), (e[0], rid))
    hours = Counter(ts.replace(minute=0, second=0, microsecond=0) for ts, _ in first.values())
    got = spark_rows(jobs.stream_new_identities_per_hour(spark, tables_dir), ["hour", "new_identities"])
    assert_same_rows(got, list(hours.items()))
    deduped = jobs.stream_dedupe_messages(spark, tables_dir)
    assert deduped.count() == len(checked) == deduped.select("record_id").distinct().count()


def test_publish_messages_round_trip(spark, data_root):
    from tessera.operators import records

    tables_dir = f"{data_root}/odd"
    published = jobs.publish_messages(spark, tables_dir)
    msgs = published.select("record_id", "ingest_ts", "value", F.lit(0).alias("kafka_partition"),
                            F.lit("t").alias("topic"), F.lit(0).cast("long").alias("kafka_offset"))
    back = spark_rows(records.validate_records(msgs), ["record_id", "name", "dob", "favorite_color",
                                                       "reject_reason"])
    stored = spark_rows(jobs._compacted(spark, tables_dir), ["record_id", "name", "dob", "favorite_color"])
    # A stored colour longer than the limit breaks the store's own rule and is rejected again.
    expected = [(*r, "value_too_long" if r[3] is not None and len(r[3]) > 15 else None) for r in stored]
    assert_same_rows(back, expected)


def test_init_stores_is_idempotent(spark, workdir):
    stores = Stores(workdir, public_root=f"{workdir}/public-only")
    stores.init(spark)
    stores.init(spark)
    for name in ("registry", "audit", "public", "quarantine", "metrics"):
        assert stores.stored_batches(spark, name) == [-1]
        assert stores.read_all(spark, name).count() == 0
    assert stores.path("public") == f"{workdir}/public-only"


def test_logged_samples_hold_public_columns_only(spark, expected, workdir, caplog):
    import logging

    tables_dir = expected[0]
    job = IngestJob(spark, spark.read.parquet(f"{tables_dir}/patient_registry.parquet"), Stores(workdir),
                    IngestConfig(id_mode="keyed", id_key="k", log_samples=3))
    with caplog.at_level(logging.INFO, logger="tessera.streaming.ingest"):
        job.run_bounded(spark.read.parquet(f"{tables_dir}/intake_messages.parquet"))
    samples = [r.getMessage() for r in caplog.records if "public sample" in r.getMessage()]
    assert len(samples) == 3
    assert all('"patient_id"' in m and '"name"' not in m and '"dob"' not in m for m in samples)
