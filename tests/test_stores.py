"""Store writes: whole-table versions, per-batch overwrites and compaction into fewer files."""

from __future__ import annotations

import os

from tessera.operators.history import compact_audit_history, rewrite_compacted
from tessera.sources.stores import Stores, publish_version, read_latest_version

from .helpers import assert_same_rows, spark_rows


def test_readers_see_whole_versions_only(spark, workdir):
    root = f"{workdir}/public"
    v0 = spark.createDataFrame([("a", "Red"), ("b", None)], "patient_id string, favorite_color string")
    assert sorted(spark_rows(publish_version(spark, v0, root))) == [("a", "Red"), ("b", None)]
    v1 = spark.createDataFrame([("a", "Blue")], "patient_id string, favorite_color string")
    publish_version(spark, v1, root)
    # A version whose write never finished has no _SUCCESS marker and is ignored.
    os.makedirs(f"{root}/version=2")
    with open(f"{root}/version=2/part-00000.parquet", "wb") as broken:
        broken.write(b"not parquet")
    assert spark_rows(read_latest_version(spark, root)) == [("a", "Blue")]


def test_batch_overwrite_is_idempotent(spark, workdir):
    stores = Stores(workdir)
    rows = spark.createDataFrame([(1, None, "x", None, "Red", "p")],
                                 "record_id long, ingest_ts timestamp, name string, dob date, "
                                 "favorite_color string, patient_id string")
    stores.write_batch(rows, "audit", 3)
    stores.write_batch(rows, "audit", 3)
    assert stores.read_all(spark, "audit").count() == 1
    assert stores.stored_batches(spark, "audit") == [3]
    assert stores.has_batch(spark, "audit", 3) and not stores.has_batch(spark, "audit", 4)


def test_rewrite_compacted_keeps_rows_in_fewer_files(spark, odd, workdir):
    audit = spark.read.parquet(f"{odd}/audit_history.parquet")
    target = f"{workdir}/compacted"
    rewritten = rewrite_compacted(spark, audit, target, target_file_rows=2_000)
    assert_same_rows(spark_rows(rewritten), spark_rows(compact_audit_history(audit).select(*rewritten.columns)))
    files = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert 1 <= len(files) <= -(-rewritten.count() // 2_000)


def test_consolidated_store_reads_the_same(spark, sf0001, workdir):
    from tessera.config import IngestConfig
    from tessera.plans import jobs

    job = jobs.run_ingest_stream(spark, sf0001, 4, IngestConfig(id_mode="keyed", id_key="k"), work=workdir)
    stores = job.stores
    before = {name: sorted(spark_rows(stores.read_all(spark, name))) for name in ("registry", "audit")}
    last = max(stores.stored_batches(spark, "metrics"))
    for name in ("registry", "audit"):
        stores.consolidate(spark, name, last - 1)
        assert stores.latest_base(spark, name) == last - 1
        assert sorted(spark_rows(stores.read_all(spark, name))) == before[name]
    assert job.audit().count() == len(before["audit"])
