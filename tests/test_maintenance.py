"""Jobs that change stored tables: merging people, recovery, replays and the maintained public table.

Invented names, messages and failures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from tessera.config import IngestConfig
from tessera.operators import history, merging
from tessera.operators.identity import lost_identities
from tessera.plans import jobs
from tessera.sources.stores import latest_version, list_subdirs
from tessera.streaming.ingest import IngestJob
from tessera.streaming.history_table import HistoryTable
from tessera.streaming.public_table import PublicTable

from . import intake_reference as ref
from .helpers import assert_same_rows, duck, spark_rows
from .test_identity import py_keyed

COMPACT = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn "
           "FROM audit_history) t WHERE rn = 1")


def stored_rows(tables_dir, checked, registry):
    """Audit rows of the topic's valid records: ID, (time, record), colour."""
    return [(registry.get((e[3], e[6])) or py_keyed(e[3], e[6]), (e[0], rid), e[5]) for rid, e in checked.items() if e[-1] is None]


def latest_colors(rows, base=()):
    latest = {pid: (None, color) for pid, color in base}
    for pid, order, color in rows:
        if pid not in latest or latest[pid][0] is None or order > latest[pid][0]:
            latest[pid] = (order, color)
    return [(pid, color) for pid, (_, color) in latest.items()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def topic(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    return tables_dir, ref.checked(tables_dir), ref.registry(tables_dir)


def test_message_fields(spark, data_root):
    tables_dir = f"{data_root}/odd"
    found = defaultdict(list)
    for ts, value in ref.load_messages(tables_dir).values():
        if not ref.check(value)[0]:
            pairs = json.loads(bytes(value), object_pairs_hook=lambda p: p)
            for key, last in dict(pairs).items():
                found[key].append((ts, last is None))
    expected = [(k, len(v), sum(n for _, n in v), min(v)[0], max(t for t, _ in v)) for k, v in found.items()]
    assert_same_rows(spark_rows(jobs.message_fields(spark, tables_dir), ["field", "messages", "null_values", "first_ts", "last_ts"]), expected)


def test_message_fields_of_odd_bodies(spark):
    bodies = [b'{"a":1,"a":null,"n\\u0061me":"x","d":{"e":1}}', b'{"a":null,"a":2}', b'{"a":1},{"_end":"1"}]', b"{}", None]
    rows = [(i, "t", 0, i, dt.datetime(2024, 3, 4, 0, 0, i), b) for i, b in enumerate([*bodies, bodies[0]])]
    rows[-1] = (0, *rows[0][1:])
    messages = spark.createDataFrame(rows, "record_id long, topic string, kafka_partition int, kafka_offset long, ingest_ts timestamp, value binary")
    from tessera.operators.records import message_fields

    assert sorted(spark_rows(message_fields(messages), ["field", "messages", "null_values"])) == [("a", 2, 1), ("d", 1, 0), ("name", 1, 0)]


def test_recovery_is_complete_and_repeatable(spark, odd):
    recovered = jobs.recover_registry(spark, odd)
    assert recovered.count() == recovered.select("name", "dob").distinct().count()
    assert lost_identities(recovered, jobs._compacted(spark, odd)).count() == 0


def plan_by_hand(tables_dir):
    """The merge plan by repeatedly joining groups that share an ID or a normal name."""
    _, people = duck(tables_dir, "SELECT name, dob, patient_id, registered_ts FROM patient_registry")
    groups = [{p} for p in people]
    normal = {p: " ".join(unicodedata.normalize("NFC", p[0]).lower().split()) for p in people}
    for key in (lambda p: p[2], lambda p: (normal[p], p[1])):
        by_key = defaultdict(set)
        for group in groups:
            for p in group:
                by_key[key(p)].add(id(group))
        parent = {id(g): id(g) for g in groups}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for linked in by_key.values():
            first, *others = linked
            for other in others:
                parent[root(other)] = root(first)
        merged = defaultdict(set)
        for group in groups:
            merged[root(id(group))] |= group
        groups = list(merged.values())
    _, stored = duck(tables_dir, f"SELECT name, dob, patient_id, count(*) FROM ({COMPACT}) c GROUP BY ALL")
    plan = []
    for group in (g for g in groups if len(g) > 1):
        keep = min((p[3], p[2]) for p in group)[1]
        for name, dob, pid, _ in group:
            counts = [(i, n) for a, b, i, n in stored if (a, b) == (name, dob)]
            plan.append((name, dob, pid, keep, pid != keep, sum(n for _, n in counts), sum(n for i, n in counts if i != keep)))
    return plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merging_people(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    plan = plan_by_hand(tables_dir)
    columns = ["name", "dob", "patient_id", "canonical_id", "repoint", "stored_records", "records_to_move"]
    assert_same_rows(spark_rows(jobs.registry_merge_plan(spark, tables_dir), columns), plan)
    assert any(p[4] for p in plan) and any(p[6] for p in plan)

    by_identity, by_id = {p[:2]: p[3] for p in plan}, {p[2]: p[3] for p in plan}
    _, audit = duck(tables_dir, f"SELECT name, dob, patient_id, ingest_ts, record_id, favorite_color FROM ({COMPACT}) c")
    _, public = duck(tables_dir, "SELECT patient_id, favorite_color FROM public_records")
    base = {}
    for pid, color in sorted(public, key=lambda p: (by_id.get(p[0], p[0]) != p[0], p[0])):
        base.setdefault(by_id.get(pid, pid), color)
    rows = [(by_identity.get((n, d)) or by_id.get(pid, pid), (ts, rid), color) for n, d, pid, ts, rid, color in audit]
    assert_same_rows(spark_rows(jobs.merge_patients(spark, tables_dir), ["patient_id", "favorite_color"]), latest_colors(rows, base.items()))


def test_merging_again_changes_nothing(spark, odd):
    plan = jobs.materialize(jobs.registry_merge_plan(spark, odd), "plan")
    registry = merging.merged_registry(jobs._registry(spark, odd), plan)
    audit = merging.merged_audit(jobs._compacted(spark, odd), plan)
    public = merging.merged_public(jobs._t(spark, odd, "public_records"), audit, plan)
    again = jobs.materialize(merging.registry_merge_plan(registry, audit), "plan")
    assert again.count() == plan.count() and again.where("repoint or records_to_move > 0").count() == 0
    assert_same_rows(spark_rows(merging.merged_audit(audit, again)), spark_rows(audit))
    assert_same_rows(spark_rows(merging.merged_public(public, audit, again)), spark_rows(public))


def test_maintained_public_table(spark, topic, workdir):
    tables_dir, checked, registry = topic
    _, base = duck(tables_dir, "SELECT patient_id, favorite_color FROM public_records")
    expected = latest_colors(stored_rows(tables_dir, checked, registry), base)
    for segments, every in ((4, 1), (5, 2)):
        config = IngestConfig(id_mode="keyed", id_key="fixture-key", publish_every=every)
        job = jobs.run_ingest_stream(spark, tables_dir, segments, config, work=f"{workdir}/{segments}",
                                     public_base=spark.read.parquet(f"{tables_dir}/public_records.parquet"))
        table = job.public_table.read()
        assert table.columns == ["patient_id", "favorite_color"]
        assert_same_rows(spark_rows(table), expected)
        # Reads touch one version, and old versions don't pile up.
        folders = {f.rsplit("/", 2)[-2] for f in table.inputFiles()}
        assert folders == {f"version={latest_version(spark, job.public_table.root)}"}
        assert len(list_subdirs(spark, job.public_table.root)) <= 3


def test_late_records_and_restarts_keep_newer_colors(spark, workdir):
    def at(second, color, record=0):
        return ("p", color, dt.datetime(2024, 3, 4, 0, 0, second), record)

    schema = "patient_id string, favorite_color string, ingest_ts timestamp, record_id long"
    base = spark.createDataFrame([("p", "Base"), ("q", "Kept")], "patient_id string, favorite_color string")
    table = PublicTable(spark, f"{workdir}/public", f"{workdir}/private", base)
    colors = []
    for version, row in enumerate([at(5, "Red"), at(3, "Late"), at(5, "Tie", 1), at(9, None)], start=1):
        table = PublicTable(spark, f"{workdir}/public", f"{workdir}/private", base.limit(0))
        table.merge(spark.createDataFrame([row], schema), version)
        table.merge(spark.createDataFrame([at(50, "Repeated")], schema), version)
        colors.append(dict(spark_rows(table.read())))
    assert colors == [{"p": c, "q": "Kept"} for c in ("Red", "Red", "Tie", None)]


def test_quarantine_replay(spark, topic, workdir):
    tables_dir, checked, registry = topic
    wider = ref.checked(tables_dir, limit=20)
    replayed = {rid for rid, e in wider.items() if e[-1] is None and checked[rid][-1] is not None}
    expected = [(rid, e[0], e[3], e[6], e[5], registry.get((e[3], e[6])) or py_keyed(e[3], e[6])) for rid, e in wider.items() if rid in replayed]
    public = spark.read.parquet(f"{tables_dir}/public_records.parquet")
    job = jobs.run_ingest_stream(spark, tables_dir, 3, work=workdir, public_base=public)
    before = spark_rows(job.quarantine())
    job.config = IngestConfig(id_mode="keyed", id_key="fixture-key", color_limit=20)

    def stop(batch_id, step):
        if step == "audit":
            raise RuntimeError("made-up failure for the test")

    job.fault = stop
    with pytest.raises(Exception, match="sinks failed"):
        job.replay_quarantine()
    # Nothing moved: readers see the quarantine and the audit store as before.
    assert_same_rows(spark_rows(job.quarantine()), before)
    assert not replayed & {r.record_id for r in job.audit().collect()}
    job.fault = None
    job.replay_quarantine()
    columns = ["record_id", "ingest_ts", "name", "dob", "favorite_color", "patient_id"]
    audit = {r[0]: r for r in spark_rows(job.audit(), columns)}
    assert_same_rows([audit[rid] for rid in replayed], expected)
    assert len(audit) == job.audit().count() == sum(e[-1] is None for e in wider.values())
    assert_same_rows(spark_rows(job.quarantine()), [r for r in before if r[0] not in replayed])
    latest = latest_colors(stored_rows(tables_dir, wider, registry))
    assert_same_rows(spark_rows(job.public()), latest)
    assert_same_rows(spark_rows(job.public_table.read()), latest_colors(stored_rows(tables_dir, wider, registry), spark_rows(public)))
    assert job.replay_quarantine() is None


def test_outage_of_the_public_store(spark, topic, workdir):
    tables_dir, checked, registry = topic
    refused = {1, 2}

    def outage(batch_id, step):
        if step == "public opened" and batch_id in refused:
            raise OSError("made-up outage for the test")

    config = IngestConfig(id_mode="keyed", id_key="fixture-key", tolerated_sinks=("public",))
    job = jobs.run_ingest_stream(spark, tables_dir, 4, config, outage, work=workdir)
    assert job.audit().count() == sum(e[-1] is None for e in checked.values())
    with pytest.raises(Exception, match="still fails"):
        job.redeliver()
    refused.clear()
    assert job.redeliver() == 2 and job.redeliver() == 0
    assert_same_rows(spark_rows(job.public()), latest_colors(stored_rows(tables_dir, checked, registry)))
    told = Counter((r.batch_id, r.outcome) for r in job.outcomes().where("sink = 'public'").collect())
    assert told == {(0, "ok"): 1, (1, "failed: OSError"): 2, (1, "ok"): 1, (2, "failed: OSError"): 1, (2, "ok"): 1, (3, "ok"): 1}


def test_failed_attempts_stay_on_record(spark, data_root, workdir):
    tables_dir = f"{data_root}/sf0.001"
    messages = spark.read.parquet(f"{tables_dir}/intake_messages.parquet")
    failing = ["registry", "quarantine"]

    def broken(batch_id, step):
        if failing and step == failing[0]:
            raise OSError("made-up failure for the test")

    from tessera.sources.stores import Stores

    job = IngestJob(spark, spark.read.parquet(f"{tables_dir}/patient_registry.parquet"), Stores(workdir),
                    IngestConfig(id_mode="keyed", id_key="k"), broken)
    while failing:
        with pytest.raises(OSError if failing[0] == "registry" else RuntimeError):
            job.run_bounded(messages)
        failing.pop(0)
    job.run_bounded(messages)
    found = {(r.attempt, r.sink): r.outcome for r in job.outcomes().collect()}
    assert found[1, "registry"] == "failed: OSError" and (1, "audit") not in found
    assert found[2, "quarantine"] == "failed: OSError" and found[2, "audit"] == "ok"
    assert {v for (attempt, _), v in found.items() if attempt == 3} == {"ok"}


def versions_by_hand(records):
    """Version rows of (patient, (time, record), colour) records, by walking through each patient's records."""
    held = defaultdict(list)
    for pid, order, color in sorted(records, key=lambda r: r[1]):
        if not held[pid] or held[pid][-1][0] != color:
            held[pid].append((color, order[0]))
    return [(pid, color, start, later[1] if later else None)
            for pid, rows in held.items() for (color, start), later in zip(rows, [*rows[1:], None])]


HISTORY = ["patient_id", "favorite_color", "valid_from", "valid_to"]


def test_history_equals_a_rebuild_after_every_step(spark, workdir):
    draw = random.Random(4)
    records = [(draw.choice(["p", "p", "q", "r", None]), (dt.datetime(2024, 3, 4, 0, 0, draw.randrange(30)), i), draw.choice(["Red", "Blue", None]))
               for i in range(120)]
    draw.shuffle(records)

    def frame(rows):
        return spark.createDataFrame([(pid, *order, color) for pid, order, color in rows],
                                     "patient_id string, ingest_ts timestamp, record_id long, favorite_color string")

    seen = records[:20]
    for step, at in enumerate([20, 21, 25, 60, 61, 90], start=1):
        # A new object for each step stands for a restart.
        table = HistoryTable(spark, workdir, frame(records[:20]), full_every=3)
        new = records[at:at + (1, 4, 35, 1, 29, 30)[step - 1]]
        table.merge(frame(new), frame(seen[20:]), step)
        table.merge(frame(records), frame([]), step)
        seen = seen + new
        assert_same_rows(spark_rows(table.read(), HISTORY), versions_by_hand(seen), f"step {step}")
    assert len(seen) == len(records) and table.version() == 6


def test_a_step_leaves_other_patients_and_older_versions_alone(spark, workdir):
    def frame(*rows):
        return spark.createDataFrame([(p, dt.datetime(2024, 3, 4, 0, 0, s), s, c) for p, s, c in rows],
                                     "patient_id string, ingest_ts timestamp, record_id long, favorite_color string")

    base = frame(("p", 1, "Red"), ("p", 5, "Blue"), ("p", 9, "Green"), ("q", 1, "Red"))
    table = HistoryTable(spark, workdir, base)
    table.merge(frame(("p", 7, "Black")), frame(), 1)
    written = spark.read.parquet(f"{workdir}/change=1")
    assert sorted(spark_rows(written, ["patient_id", "favorite_color"])) == [("p", "Black"), ("p", "Blue"), ("p", "Green")]


def compacted_rows(tables_dir):
    return [(pid, (ts, rid), color) for pid, ts, rid, color in duck(tables_dir, f"SELECT patient_id, ingest_ts, record_id, favorite_color FROM ({COMPACT})")[1]]


def test_history_kept_by_the_stream(spark, topic):
    tables_dir, checked, registry = topic
    earlier = compacted_rows(tables_dir)
    known = {order[1] for _, order, _ in earlier}
    new = [r for r in stored_rows(tables_dir, checked, registry) if r[1][1] not in known]
    expected = versions_by_hand(earlier + new)
    assert_same_rows(spark_rows(jobs.maintain_version_history(spark, tables_dir, 3), HISTORY), expected)


def test_taking_over_stores(spark, topic, workdir):
    tables_dir, checked, _ = topic
    registry = {(r.name, r.dob): r.patient_id for r in jobs.recover_registry(spark, tables_dir).collect()}
    added = {}
    for name, dob, pid in duck(tables_dir, "SELECT name, dob, lower(patient_id) FROM registry_imports WHERE name IS NOT NULL AND dob IS NOT NULL "
                               "AND regexp_full_match(lower(patient_id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')")[1]:
        if (name, dob) not in registry:
            added[name, dob] = min(pid, added.get((name, dob), pid))
    registry |= added
    earlier = compacted_rows(tables_dir)
    known = {order[1] for _, order, _ in earlier}
    new = [r for r in stored_rows(tables_dir, checked, registry) if r[1][1] not in known]
    stored = duck(tables_dir, "SELECT patient_id, favorite_color FROM public_records")[1]
    expected = latest_colors(earlier + new, stored)

    taken = jobs.take_over(spark, tables_dir, f"{workdir}/first", 3)
    public = spark_rows(spark.read.parquet(f"{taken}/public_records"))
    assert_same_rows(public, expected)
    audit = spark.read.parquet(f"{taken}/audit_history")
    assert audit.count() == audit.select("record_id").distinct().count() == len(earlier) + len(new)

    # The published tables serve as the input of a second run, which adds nothing.
    again = f"{workdir}/again"
    for name in ("patient_registry", "audit_history", "public_records"):
        spark.read.parquet(f"{taken}/{name}").write.parquet(f"{again}/{name}.parquet")
    for name in ("registry_imports", "intake_messages"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(f"{again}/{name}.parquet")
    second = jobs.take_over(spark, again, f"{workdir}/second")
    assert_same_rows(spark_rows(spark.read.parquet(f"{second}/public_records")), public)
    for name in ("patient_registry", "audit_history"):
        assert spark.read.parquet(f"{second}/{name}").count() == spark.read.parquet(f"{taken}/{name}").count()


def test_taking_over_reads_each_large_store_once(spark, sf0001, workdir, monkeypatch):
    calls = Counter()

    def counted(owner, name):
        original = getattr(owner, name)

        def call(*args, **kwargs):
            calls[name] += 1
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, call)

    counted(history, "compact_audit_history")
    counted(IngestJob, "_registry_rows")
    jobs.take_over(spark, sf0001, f"{workdir}/taken", 2)
    assert calls == {"compact_audit_history": 1, "_registry_rows": 2}  # the registry once for each of two batches
