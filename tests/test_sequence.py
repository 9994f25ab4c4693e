"""Chunked ordered scans equal a plain per-key scan, including a hot key cut across chunks."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators.sequence import chunk_in_order, next_values, previous_values, running_max_before


def _rows(seed, n, keys):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        k = 0 if rng.random() < 0.4 else rng.randrange(keys)  # key 0 is hot
        out.append((k, i, rng.choice([None, 1, 2, 3]), rng.randrange(100)))
    rng.shuffle(out)
    return out


def _brute(rows):
    by_key = {}
    for k, o, v, m in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((o, v, m))
    prev, nxt, runmax = {}, {}, {}
    for k, seq in by_key.items():
        best = None
        for i, (o, v, m) in enumerate(seq):
            prev[o] = (i > 0, seq[i - 1][1] if i else None)
            nxt[o] = (i + 1 < len(seq), seq[i + 1][1] if i + 1 < len(seq) else None)
            runmax[o] = best
            best = m if best is None else max(best, m)
    return prev, nxt, runmax


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 300), keys=st.integers(1, 6), chunks=st.integers(1, 9))
def test_chunked_scans_match_brute_force(spark, seed, n, keys, chunks):
    rows = _rows(seed, n, keys)
    df = spark.createDataFrame(rows, "k int, o int, v int, m int")
    chunked = chunk_in_order(df, ["k"], ["o"], chunks)
    prev, nxt, runmax = _brute(rows)
    got_prev = {r["o"]: (r["has_prev"], r["prev_v"])
                for r in previous_values(chunked, ["k"], ["o"], ["v"]).collect()}
    got_next = {r["o"]: (r["has_next"], r["next_v"])
                for r in next_values(chunked, ["k"], ["o"], ["v"]).collect()}
    got_max = {r["o"]: r["max_before"] for r in running_max_before(chunked, ["k"], ["o"], "m").collect()}
    assert got_prev == prev
    assert got_next == nxt
    assert got_max == runmax


def test_hot_key_spreads_over_chunks(spark):
    rows = [(0, i, i % 3, i) for i in range(2000)] + [(1, i, 0, i) for i in range(10)]
    chunked = chunk_in_order(spark.createDataFrame(rows, "k int, o int, v int, m int"), ["k"], ["o"], 8)
    chunks_of_hot_key = {r["_chunk"] for r in chunked.where("k = 0").select("_chunk").collect()}
    assert len(chunks_of_hot_key) >= 6
