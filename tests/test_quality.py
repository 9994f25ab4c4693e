"""Registry quality reports against brute-force statements."""

from __future__ import annotations

import itertools
import re
import unicodedata

import duckdb

from tessera.plans import jobs

from .helpers import assert_same_rows, spark_rows


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _registry(tables_dir):
    return duckdb.connect().execute(
        f"SELECT name, dob, patient_id FROM read_parquet('{tables_dir}/patient_registry.parquet')").fetchall()


def test_near_duplicate_names_all_pairs(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables_dir = f"{data_root}/{folder}"
        by_dob = {}
        for name, dob, pid in _registry(tables_dir):
            by_dob.setdefault(dob, []).append((name, pid))
        want = set()
        for dob, people in by_dob.items():
            for (a, pa), (b, pb) in itertools.combinations(people, 2):
                if a != b and abs(len(a) - len(b)) <= 1 and _lev(a, b) == 1:
                    (x, px), (y, py) = sorted([(a, pa), (b, pb)], key=lambda t: t[0].encode("utf-8"))
                    want.add((x, y, dob, px, py))
        got = spark_rows(jobs.near_duplicate_names(spark, tables_dir),
                         ["name_a", "name_b", "dob", "patient_id_a", "patient_id_b"])
        assert_same_rows(got, list(want), folder)


def _normal(name):
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def test_identity_clusters_union_find(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables_dir = f"{data_root}/{folder}"
        con = duckdb.connect()
        imports = con.execute(
            f"SELECT name, dob, patient_id FROM read_parquet('{tables_dir}/registry_imports.parquet')").fetchall()
        shape = re.compile(r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}")
        rows = [(n, d, p.lower()) for n, d, p in _registry(tables_dir)]
        rows += [(n, d, p.lower()) for n, d, p in imports
                 if n is not None and d is not None and p is not None and shape.fullmatch(p)]
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        def union(a, b):
            parent[find(a)] = find(b)

        for n, d, p in rows:
            union(("node", n, d), ("id", p))
            union(("node", n, d), ("norm", _normal(n), d))
        members = {}
        for n, d, p in rows:
            members.setdefault(find(("node", n, d)), {}).setdefault((n, d), set()).add(p)
        want = []
        for comp in members.values():
            label = min(p for ids in comp.values() for p in ids)
            want += [(n, d, label, len(comp)) for (n, d) in comp]
        got = spark_rows(jobs.identity_clusters(spark, tables_dir), ["name", "dob", "cluster_id", "size"])
        assert_same_rows(got, want, folder)
        assert any(r[3] > 1 for r in got)
