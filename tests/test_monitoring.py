"""Topic reports and estimates, against plain-Python statements over the same messages."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from tessera.plans import jobs

from . import intake_reference as ref
from .helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    return tables_dir, ref.checked(tables_dir)


def _minute(ts):
    return ts.replace(second=0, microsecond=0)


def test_volume_and_peaks(spark, case):
    tables_dir, checked = case
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    raw = con.execute(f"SELECT ingest_ts, octet_length(value) FROM "
                      f"read_parquet('{tables_dir}/intake_messages.parquet')").fetchall()
    agg = {}
    for ts, size in raw:
        m = _minute(ts.astimezone(dt.timezone.utc).replace(tzinfo=None))
        n, b, mx = agg.get(m, (0, 0, None))
        agg[m] = (n + 1, b + (size or 0), mx if size is None else max(mx or 0, size))
    got = spark_rows(jobs.data_volume_per_minute(spark, tables_dir), ["minute", "messages", "bytes", "max_bytes"])
    assert_same_rows(got, [(m, *v) for m, v in agg.items()])
    per_minute = Counter(_minute(e[0]) for e in checked.values())
    top = sorted(per_minute.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert spark_rows(jobs.peak_minutes(spark, tables_dir), ["minute", "records"]) == top


def test_senders(spark, case):
    tables_dir, checked = case
    valid = [e for e in checked.values() if e[-1] is None]
    counts = Counter((e[3], e[6]) for e in valid)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][1], kv[0][0].encode("utf-8")))[:10]
    got = spark_rows(jobs.top_senders(spark, tables_dir), ["name", "dob", "records", "share"])
    assert [(r[0], r[1], r[2]) for r in got] == [(n, d, c) for (n, d), c in top]
    assert all(math.isclose(r[3], r[2] / len(valid), rel_tol=1e-6) for r in got)
    windows = Counter()
    for e in valid:
        start = e[0].replace(minute=e[0].minute - e[0].minute % 10, second=0, microsecond=0)
        windows[(e[3], e[6], start)] += 1
    bursts = spark_rows(jobs.burst_senders(spark, tables_dir), ["name", "dob", "window_start", "records"])
    assert_same_rows(bursts, [(*k, v) for k, v in windows.items() if v > 20])


def test_identities_per_day_exact_and_estimated(spark, case):
    tables_dir, checked = case
    valid = [e for e in checked.values() if e[-1] is None]
    ids, recs = {}, Counter()
    for e in valid:
        ids.setdefault(e[0].date(), set()).add((e[3], e[6]))
        recs[e[0].date()] += 1
    got = spark_rows(jobs.distinct_identities_per_day(spark, tables_dir), ["day", "identities", "records"])
    assert_same_rows(got, [(d, len(s), recs[d]) for d, s in ids.items()])
    for day, est in spark_rows(jobs.approx_distinct_identities_per_day(spark, tables_dir),
                               ["day", "identities_estimate"]):
        assert abs(est - len(ids[day])) <= 0.05 * len(ids[day])


def test_color_frequency_estimates(spark, case):
    tables_dir, checked = case
    exact = Counter(e[5] for e in checked.values() if e[-1] is None and e[5] is not None)
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = dict(spark_rows(jobs.approx_color_frequencies(spark, tables_dir),
                          ["favorite_color", "records_estimate"]))
    for color, est in got.items():
        assert abs(est - exact[color]) <= 0.02 * exact[color]
        assert exact[color] >= tenth * 0.98
    for color, n in exact.items():
        if n > tenth * 1.02:
            assert color in got


def test_ack_quantiles_rank_error(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT (sent_ts AT TIME ZONE 'UTC')::DATE, (epoch_us(acked_ts) - epoch_us(sent_ts)) / 1000.0 "
        f"FROM read_parquet('{tables_dir}/producer_acks.parquet') WHERE error IS NULL").fetchall()
    by_day = {}
    for d, lat in rows:
        by_day.setdefault(d, []).append(lat)
    for r in jobs.approx_ack_latency_quantiles(spark, tables_dir).collect():
        lats = sorted(by_day[r["day"]])
        assert r["sends"] == len(lats)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.95, "p95_ms")):
            value = r[col]
            ranks = [i for i, x in enumerate(lats) if math.isclose(x, value, abs_tol=1e-6)]
            target = q * len(lats)
            assert ranks and min(abs(i + 1 - target) for i in ranks) <= 0.01 * len(lats) + 1


def test_out_of_order_messages(spark, case):
    tables_dir, _ = case
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT DISTINCT record_id, kafka_partition, kafka_offset, epoch_us(ingest_ts) FROM "
                       f"read_parquet('{tables_dir}/intake_messages.parquet')").fetchall()
    want, best = [], {}
    for rid, p, o, us in sorted(rows, key=lambda r: (r[1], r[2])):
        if p in best and us < best[p]:
            want.append((rid, int((best[p] - us) / 1000)))
        best[p] = max(best.get(p, us), us)
    got = spark_rows(jobs.out_of_order_messages(spark, tables_dir), ["record_id", "lag_ms"])
    assert_same_rows(got, want)


def test_review_sample_is_repeatable_and_sized(spark, sf001):
    first = spark_rows(jobs.review_sample(spark, sf001), ["record_id"])
    again = spark_rows(jobs.review_sample(spark, sf001), ["record_id"])
    assert sorted(first) == sorted(again)
    n = jobs.anonymize_records(spark, sf001).count()
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)
