"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import identity
from tessera.plans import jobs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_message_is_parsed_once(spark, sf001):
    plan = _plan(jobs.valid_records(spark, sf001))
    # Once for every message, and again only for those whose fields may hold a rewritten number.
    assert plan.count("struct(_json, from_json(") == 1
    assert len(re.findall(r"struct\(_json, CASE WHEN RLIKE\(concat_ws\(.{0,300}?\) THEN from_json\(", plan, re.DOTALL)) == 1
    assert plan.count("from_json(") == 2
    assert plan.count("tryValidateUTF8String") == 1


def test_public_reports_never_read_identities(spark, sf001):
    for job in (jobs.rebuild_public, jobs.snapshot_as_of):
        plan = _plan(job(spark, sf001))
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert scans and all("name#" not in s and "dob#" not in s for s in scans), job.__name__
    # Version history reads its ordered chunks from a checkpoint made from the same columns.
    plan = _plan(jobs.version_history(spark, sf001))
    assert "name#" not in plan and "dob#" not in plan


def test_patient_lookup_filters_reach_the_scan(spark, sf001):
    df = jobs.find_patient(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(name" in plan and "EqualTo(dob" in plan


def test_record_ids_are_not_shuffled_twice(spark, sf001):
    plan = _plan(jobs.valid_records(spark, sf001))
    assert plan.count("Exchange hashpartitioning(record_id") <= 1


def test_name_variants_stay_off_the_driver(spark, sf001):
    assert "Broadcast" not in _plan(jobs.near_duplicate_names(spark, sf001))


@pytest.mark.parametrize("join", [identity.match_identities, identity.known_patient_records])
def test_records_of_a_frequent_sender_are_split(spark, join):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    name = F.when(F.col("id") % 2 == 0, "Frequent Sender").otherwise(F.concat(F.lit("Sender "), "id"))
    valid = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("record_id"), F.timestamp_seconds("id").alias("ingest_ts"), name.alias("name"),
        F.date_from_unix_date(F.lit(0)).alias("dob"), F.sha2(F.col("id").cast("string"), 256).alias("favorite_color"))
    registry = valid.select("name", "dob").distinct().withColumn("patient_id", F.sha2("name", 256))
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = join(valid, registry)
        joined.collect()  # adaptive execution shows its final plan on the frame that ran
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
