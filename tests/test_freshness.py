"""Freshness and ingest delay against plain loops over the stored records."""

from __future__ import annotations

import math
from collections import defaultdict

from tessera.plans import jobs


def test_ingest_lag_by_batch(spark, sf0001):
    delays = defaultdict(list)
    for r in jobs.compact_audit_history(spark, sf0001).collect():
        delays[r.batch_id].append(int((r.committed_ts - r.ingest_ts).total_seconds() * 1_000_000 + 0.5) // 1000)
    got = {r.batch_id: tuple(r)[1:] for r in jobs.ingest_lag_by_batch(spark, sf0001).collect()}
    want = {b: (len(d), *(sorted(d)[math.ceil(p * len(d) / 100) - 1] for p in (50, 95, 99, 100))) for b, d in delays.items()}
    assert got == want


def test_public_freshness(spark, sf0001):
    public = {r.patient_id: r.favorite_color for r in spark.read.parquet(f"{sf0001}/public_records.parquet").collect()}
    records = defaultdict(list)
    for r in jobs.compact_audit_history(spark, sf0001).collect():
        records[r.patient_id].append((r.ingest_ts, r.record_id, r.favorite_color))
    want = {}
    for patient, rows in records.items():
        rows.sort(key=lambda r: r[:2])
        same = [i for i, r in enumerate(rows) if patient in public and r[2] == public[patient]]
        behind = len(rows) - 1 - same[-1] if same else len(rows)
        want[patient] = (patient in public, behind, bool(same))
    got = {r.patient_id: (r.in_public, r.records_behind, r.lag_ms is not None)
           for r in jobs.public_freshness(spark, sf0001).collect()}
    assert got == want
