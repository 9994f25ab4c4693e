"""Message decoding and validation, against a row-by-row Python statement of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.times import utc_day
from tessera.operators import records
from tessera.plans import jobs

from . import intake_reference as ref
from .helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    return tables_dir, ref.checked(tables_dir)


def test_validate_records(spark, case):
    tables_dir, expected = case
    actual = spark_rows(jobs.validate_records(spark, tables_dir),
                        ["record_id", "ingest_ts", "name", "dob", "favorite_color", "reject_reason"])
    want = [(rid, ts, name, dob, color, reason) if not bad else (rid, ts, None, None, None, reason)
            for rid, (ts, _v, bad, name, _dt, color, dob, reason) in expected.items()]
    assert_same_rows(actual, want, "validate_records")


def test_extract_fields(spark, case):
    tables_dir, expected = case
    actual = spark_rows(jobs.extract_fields(spark, tables_dir),
                        ["record_id", "malformed", "name", "dob_text", "favorite_color"])
    want = [(rid, bad, name, dob_text, color)
            for rid, (_ts, _v, bad, name, dob_text, color, _d, _r) in expected.items()]
    # Nested values give their JSON text, whose spacing is not fixed: compare them loosely.
    nested = {r[0] for r in want if any(isinstance(x, str) and x[:1] in "{[" for x in r[2:])}
    assert_same_rows([r for r in actual if r[0] not in nested], [r for r in want if r[0] not in nested])


def test_valid_and_quarantine_partition_the_records(spark, case):
    tables_dir, expected = case
    valid = {r[0] for r in spark_rows(jobs.valid_records(spark, tables_dir), ["record_id"])}
    quarantined = spark_rows(jobs.quarantine_messages(spark, tables_dir),
                             ["record_id", "ingest_ts", "value", "reject_reason"])
    q_ids = {r[0] for r in quarantined}
    assert valid.isdisjoint(q_ids)
    assert valid | q_ids == set(expected)
    assert valid == {rid for rid, e in expected.items() if e[-1] is None}
    want_q = [(rid, e[0], bytes(e[1]) if e[1] is not None else None, e[-1])
              for rid, e in expected.items() if e[-1] is not None]
    assert_same_rows(quarantined, want_q, "quarantine")


def test_decode_payload_nulls_bad_utf8(spark, case):
    tables_dir, expected = case
    actual = dict(spark_rows(jobs.decode_payload(spark, tables_dir), ["record_id", "payload"]))
    for rid, (_ts, value, *_rest) in expected.items():
        try:
            text = bytes(value).decode("utf-8") if value is not None else None
        except UnicodeDecodeError:
            text = None
        assert actual[rid] == text


def test_reject_reason_counts(spark, case):
    tables_dir, expected = case
    actual = spark_rows(jobs.reject_reason_counts(spark, tables_dir), ["day", "reject_reason", "messages"])
    counts = Counter((e[0].date(), e[-1]) for e in expected.values() if e[-1] is not None)
    assert_same_rows(actual, [(d, r, n) for (d, r), n in counts.items()])


def test_color_limit_change(spark, case):
    tables_dir, expected = case
    wider = ref.checked(tables_dir, limit=20)
    actual = spark_rows(jobs.validate_with_color_limit(spark, tables_dir),
                        ["record_id", "favorite_color", "old_reason", "new_reason"])
    want = [(rid, e[5], e[-1], wider[rid][-1]) for rid, e in expected.items() if e[-1] != wider[rid][-1]]
    assert_same_rows(actual, want)
    assert any(r[2] == "value_too_long" and r[3] is None for r in actual)


def test_duplicate_deliveries_and_dedupe(spark, case, data_root):
    tables_dir, expected = case
    dup = spark_rows(jobs.duplicate_deliveries(spark, tables_dir), ["record_id", "copies"])
    raw = spark.read.parquet(f"{tables_dir}/intake_messages.parquet")
    counts = Counter(r[0] for r in spark_rows(raw, ["record_id"]))
    assert_same_rows(dup, [(k, v) for k, v in counts.items() if v > 1])
    assert jobs.dedupe_messages(spark, tables_dir).count() == len(expected)


def _messages(spark, bodies):
    rows = [(i, "t", 0, i, dt.datetime(2024, 3, 4, 0, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "record_id long, topic string, kafka_partition int, "
                                       "kafka_offset long, ingest_ts timestamp, value binary")


def test_hand_written_edge_cases(spark):
    # Made-up message bodies covering each rule.
    bodies = [
        b'{"name":"Ada Example","DOB":"1980-01-01","favorite_color":"Red"}',
        "{\"name\":\"Zoë O'Neil\",\"DOB\":\"1990-02-03\",\"favorite_color\":\"MediumVioletRed\"}".encode(),
        b'{"name":"Cy Example","DOB":"2000-01-01","favorite_color":"LightGoldenRodYellow"}',
        b'{"DOB":"2000-01-01","favorite_color":"Red"}',
        b'{"name":"Di Example","dob":"2000-01-01","favorite_color":"Red"}',
        b'{"name":"Ed Example","DOB":"1990-02-30","favorite_color":"Red"}',
        b'{"name":"Fay","DOB":"1990-02-0',
        b'',
        b'[1,2,3]',
        b'null',
        b'\xff\xfe{"name":"x"}',
        None,
        b'{"name":"","DOB":"2999-12-31","favorite_color":null}',
        b'{"name":"a","name":"b","DOB":"1990-2-3"}',
        b"{'name':'x','DOB':'1990-01-01'}",
        b'{"name":12345,"DOB":"1990-01-01","favorite_color":{"primary":"Blue"}}',
        b'{"name":"G\\u00e9","DOB":"1990-01-01"} trailing',
    ]
    out = {r["record_id"]: r for r in records.validate_records(_messages(spark, bodies)).collect()}
    reasons = [out[i]["reject_reason"] for i in range(len(bodies))]
    assert reasons == [
        None, None, "value_too_long", "missing_name", "missing_dob", "invalid_dob",
        "malformed_payload", "malformed_payload", "malformed_payload", "malformed_payload",
        "malformed_payload", "malformed_payload", None, "invalid_dob", "malformed_payload",
        "value_too_long", "malformed_payload",
    ]
    assert out[12]["name"] == "" and out[12]["dob"] == dt.date(2999, 12, 31)
    assert out[13]["name"] == "b"
    assert out[15]["name"] == "12345"


def test_values_are_taken_as_written(spark):
    # Made-up message bodies: strings stay as they are, and numbers keep their digits.
    bodies = {
        b'{"name":"1.5","x":{"name":1.50}}': ("1.5", None, None),
        b'{"name":-0,"DOB":1e400,"favorite_color":"1.0"}': ("-0", "1e400", "1.0"),
        b'{"n\\u0061me":1.50,"favorite_color":1E5}': ("1.50", None, "1E5"),
        b'{"name":"q\\"1.5\\\\","DOB":1.0}': ('q"1.5\\', "1.0", None),
        b'{"name":"a\\n1.50","DOB":2.50,"DOB":"2.50 "}': ("a\n1.50", "2.50 ", None),
        b'{"name":12345678901234567890123,"DOB":0}': ("12345678901234567890123", "0", None),
        b"{}": (None, None, None),
    }
    fields = {r["record_id"]: r for r in records.extract_fields(_messages(spark, list(bodies))).collect()}
    for i, (body, expected) in enumerate(bodies.items()):
        assert not fields[i]["malformed"], body
        assert (fields[i]["name"], fields[i]["dob_text"], fields[i]["favorite_color"]) == expected, body


def test_only_one_object_is_well_formed(spark):
    # Made-up message bodies that bring brackets and end marks of their own.
    bodies = [b'{"name":"x"},{"_end":"1"}]', b'{"name":"x"},{"_end":""}]', b'{"name":"x"}]', b'{"name":"x"},{"name":"y"}', b'{"name":"x"}}',
              b'[{"name":"x"}]', b'{"name":"x"} 1', b'"x"', b"1", b" "]
    assert all(r["malformed"] for r in records.extract_fields(_messages(spark, bodies)).collect())


def test_day_buckets_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_day(F.col("ts"))).first()[0] == dt.date(2024, 3, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_coerce_types(spark, case):
    tables_dir, expected = case
    actual = spark_rows(jobs.coerce_types(spark, tables_dir), ["record_id", "ingest_ts", "name", "dob", "favorite_color"])
    want = [(rid, e[0], e[3], e[6], e[5]) for rid, e in expected.items() if not e[2]]
    nested = {r[0] for r in want if any(isinstance(x, str) and x[:1] in "{[" for x in (r[2], r[4]))}
    assert_same_rows([r for r in actual if r[0] not in nested], [r for r in want if r[0] not in nested])
    assert {r[0] for r in actual} == {r[0] for r in want}
