"""Identity resolution and the registry jobs, against plain-Python statements."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.ids import keyed_patient_id
from tessera.plans import jobs

from . import intake_reference as ref
from .helpers import assert_same_rows, spark_rows


def py_keyed(name, dob, key="fixture-key"):
    digest = hmac.new(key.encode(), f"{dob.isoformat()}|{name}".encode(), hashlib.sha256).hexdigest()
    return f"{digest[:8]}-{digest[8:12]}-{digest[12:16]}-{digest[16:20]}-{digest[20:32]}"


def test_keyed_id_vector(spark):
    df = spark.createDataFrame([("Zoë O'Neil", "1990-02-03")], "name string, d string")
    got = df.select(keyed_patient_id(F.col("name"), F.col("d").cast("date"), "fixture-key")).first()[0]
    assert got == "e427bdbf-1ef9-93ac-2415-35b53964f52e"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    checked = ref.checked(tables_dir)
    valid = {rid: e for rid, e in checked.items() if e[-1] is None}
    return tables_dir, valid, ref.registry(tables_dir)


def test_match_new_known(spark, case):
    tables_dir, valid, reg = case
    matched = spark_rows(jobs.match_identities(spark, tables_dir),
                         ["record_id", "name", "dob", "favorite_color", "patient_id"])
    want = [(rid, e[3], e[6], e[5], reg.get((e[3], e[6]))) for rid, e in valid.items()]
    assert_same_rows(matched, want, "match")
    new = {r[0] for r in spark_rows(jobs.new_patient_records(spark, tables_dir), ["record_id"])}
    known = spark_rows(jobs.known_patient_records(spark, tables_dir), ["record_id", "patient_id"])
    assert new == {r[0] for r in want if r[4] is None}
    assert_same_rows(known, [(r[0], r[4]) for r in want if r[4] is not None])


def test_distinct_identities_and_lookup(spark, case):
    tables_dir, valid, reg = case
    counts = Counter((e[3], e[6]) for e in valid.values())
    actual = spark_rows(jobs.distinct_identities(spark, tables_dir), ["name", "dob", "records"])
    assert_same_rows(actual, [(n, d, c) for (n, d), c in counts.items()])
    looked = spark_rows(jobs.lookup_registry(spark, tables_dir), ["name", "dob", "patient_id"])
    assert_same_rows(looked, [(n, d, p) for (n, d), p in reg.items() if (n, d) in counts])


def test_keyed_ids_and_append_registry(spark, case):
    tables_dir, valid, reg = case
    new_keys = {(e[3], e[6]) for e in valid.values() if (e[3], e[6]) not in reg}
    keyed = spark_rows(jobs.keyed_patient_ids(spark, tables_dir), ["name", "dob", "patient_id"])
    assert_same_rows(keyed, [(n, d, py_keyed(n, d)) for n, d in new_keys])
    appended = spark_rows(jobs.append_registry(spark, tables_dir), ["name", "dob", "patient_id"])
    want = [(n, d, p) for (n, d), p in reg.items()] + [(n, d, py_keyed(n, d)) for n, d in new_keys]
    assert_same_rows(appended, want)


def test_new_identities_per_day(spark, case):
    tables_dir, valid, reg = case
    first = {}
    for rid, e in valid.items():
        key = (e[3], e[6])
        if key in reg:
            continue
        first[key] = min(first.get(key, (e[0], rid)), (e[0], rid))
    want = Counter(ts.date() for ts, _ in first.values())
    actual = spark_rows(jobs.new_identities_per_day(spark, tables_dir), ["day", "new_identities"])
    assert_same_rows(actual, list(want.items()))


def test_resolve_identities_laws(spark, case):
    tables_dir, valid, reg = case
    resolved = jobs.resolve_identities(spark, tables_dir)
    first = spark_rows(resolved, ["record_id", "name", "dob", "patient_id"])
    again = spark_rows(resolved, ["record_id", "name", "dob", "patient_id"])
    assert sorted(first) == sorted(again), "stored IDs must not change when the result is recomputed"
    replay = spark_rows(jobs.resolve_identities(spark, tables_dir), ["record_id", "name", "dob", "patient_id"])
    assert sorted(replay) == sorted(first), "a replayed job must reuse the IDs it stored"
    assert {r[0] for r in first} == set(valid) and len(first) == len(valid)
    ids = {}
    for _rid, name, dob, pid in first:
        ids.setdefault((name, dob), set()).add(pid)
    assert all(len(v) == 1 for v in ids.values())
    v4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")
    new_ids = []
    for key, (pid,) in ids.items():
        if key in reg:
            assert pid == reg[key]
        else:
            assert v4.fullmatch(pid)
            new_ids.append(pid)
    assert len(set(new_ids)) == len(new_ids)
    assert not set(new_ids) & set(reg.values())


def test_find_patient_exact(spark, sf001):
    row = jobs.find_patient(spark, sf001).collect()
    assert len(row) == 1 and row[0]["name"] == "Quorra Vendelmast"
    assert jobs.find_patient(spark, sf001, name="quorra vendelmast").count() == 0
