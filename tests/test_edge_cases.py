"""A hand-written scenario through the streaming ingest, one rule per record.

All names, dates and colours here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tessera.config import IngestConfig
from tessera.functions.ids import is_uuid_text
from tessera.functions.payload import with_message_fields
from tessera.operators.history import version_history
from tessera.sources.stores import Stores
from tessera.sources.stream import MESSAGE_SCHEMA, read_file_stream
from tessera.streaming.ingest import IngestJob

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ADA_ID = "0a0a0a0a-0000-4000-8000-00000000000a"

# (record_id, batch, JSON body); records 2 and 3 share a timestamp.
RECORDS = [
    (1, 0, '{"name":"Ada Example","DOB":"1980-01-01","favorite_color":"Red"}'),
    (2, 0, '{"name":"Bo Example","DOB":"1990-02-03","favorite_color":"Blue"}'),
    (3, 0, '{"name":"Bo Example","DOB":"1990-02-03","favorite_color":"Green"}'),
    (4, 0, '{"name":"Bo Example","DOB":"1991-02-03","favorite_color":"Red"}'),
    (5, 0, '{"name":"bo example","DOB":"1990-02-03","favorite_color":"Red"}'),
    (6, 0, '{"name":"Zoë O\'Neil","DOB":"1990-02-03","favorite_color":"MediumVioletRed"}'),
    (7, 0, '{"name":"Cy Example","DOB":"2000-01-01","favorite_color":"LightGoldenRodYellow"}'),
    (8, 0, '{"DOB":"2000-01-01","favorite_color":"Red"}'),
    (9, 0, '{"name":"Di Example","dob":"2000-01-01","favorite_color":"Red"}'),
    (10, 0, '{"name":"Ed Example","DOB":"1990-02-30","favorite_color":"Red"}'),
    (11, 0, '{"name":"Fay Example","DOB":"19'),
    (12, 2, '{"name":"Ada Example","DOB":"1980-01-01","favorite_color":"Black"}'),
    (13, 2, '{"name":"Bo Example","DOB":"1990-02-03","favorite_color":null}'),
    (14, 2, '{"name":"Zoë O\'Neil","DOB":"1990-02-03","favorite_color":"MediumVioletRed"}'),
]


def _ts(record_id: int) -> dt.datetime:
    return START + dt.timedelta(seconds=2 if record_id == 3 else record_id)


def _land(spark, topic: str) -> None:
    for batch in (0, 1, 2):
        rows = [(rid, "t", 0, rid, _ts(rid), body.encode("utf-8")) for rid, b, body in RECORDS if b == batch]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{topic}/segment-{batch}")
        time.sleep(1.1)  # distinct modification times keep the segments in order


def test_scenario(spark, workdir):
    topic = f"{workdir}/topic"
    _land(spark, topic)
    registry = spark.createDataFrame(
        [("Ada Example", dt.date(1980, 1, 1), ADA_ID),
         ("Idle Example", dt.date(1970, 1, 1), "0b0b0b0b-0000-4000-8000-00000000000b")],
        "name string, dob date, patient_id string")
    job = IngestJob(spark, registry, Stores(f"{workdir}/stores"), IngestConfig())
    stream = read_file_stream(spark, topic + "/*", glob="*.parquet", max_files_per_trigger=1)
    job.start(stream, f"{workdir}/checkpoint", trigger={"availableNow": True}).awaitTermination()

    audit = {r["record_id"]: r for r in job.audit().collect()}
    assert sorted(audit) == [1, 2, 3, 4, 5, 6, 12, 13, 14]
    reasons = {r["record_id"]: r["reject_reason"] for r in job.quarantine().collect()}
    assert reasons == {7: "value_too_long", 8: "missing_name", 9: "missing_dob",
                       10: "invalid_dob", 11: "malformed_payload"}
    pid = {rid: audit[rid]["patient_id"] for rid in audit}
    assert pid[1] == pid[12] == ADA_ID
    assert pid[2] == pid[3] == pid[13] != ADA_ID
    assert len({pid[2], pid[4], pid[5], pid[6]}) == 4
    assert pid[6] == pid[14]
    assert job.registry_table().count() == 6

    public = {r["patient_id"]: r["favorite_color"] for r in job.public().collect()}
    assert public == {ADA_ID: "Black", pid[2]: None, pid[4]: "Red", pid[5]: "Red",
                      pid[6]: "MediumVioletRed"}
    assert len(public) == 5

    versions = version_history(job.audit().select("patient_id", "ingest_ts", "record_id", "favorite_color"))
    assert versions.count() == 8
    bo = versions.where(F.col("patient_id") == pid[2]).orderBy("valid_from", "favorite_color").collect()
    assert [v["favorite_color"] for v in bo] == ["Blue", "Green", None]
    assert bo[0]["valid_from"] == bo[0]["valid_to"]  # the tie gives an empty period

    first_wins = IngestJob(spark, registry, job.stores, IngestConfig(first_wins_public=True))
    first = {r["patient_id"]: r["favorite_color"] for r in first_wins.public().collect()}
    assert first[ADA_ID] == "Red" and first[pid[2]] == "Blue"

    metrics = job.metrics().collect()
    assert sorted(r["batch_id"] for r in metrics) == [0, 2]  # the empty batch writes nothing
    assert os.path.isdir(f"{workdir}/stores/audit/batch_id=0")
    assert not os.path.isdir(f"{workdir}/stores/audit/batch_id=1")


def test_only_one_whole_object_is_well_formed(spark):
    bodies = {
        '{"name":"A"}': "A", ' {"name":"A"}\n': "A", '{"name":"A","name":"B"}': "B", '{"name":{"x":1}}': '{"x":1}',
        '{"name":1.50}': "1.50", '{"name":1E5}': "1E5", '{"name":12}': "12", '{"name":"1.50"}': "1.50",
        '{"name":0.12345678901234567890123}': "0.12345678901234567890123",
    }
    broken = ['{"name":"A"}{"x":1}', '{"name":"A"},{"x":1}', '{"name":"A"} junk }', '{"name":"A"}}', '{"name":NaN}',
              '{"name":"A"', '[{"name":"A"}]', "", "null", "3", '"A"', '{"name":"A"}]']
    rows = [(i, body.encode()) for i, body in enumerate([*bodies, *broken])]
    found = with_message_fields(spark.createDataFrame(rows, "record_id int, value binary"), "record_id").collect()
    got = {rows[r.record_id][1].decode(): (r.malformed, r.name) for r in found}
    assert got == {**{b: (False, name) for b, name in bodies.items()}, **{b: (True, None) for b in broken}}


def test_id_with_a_newline_is_refused(spark):
    rows = spark.createDataFrame([(ADA_ID,), (ADA_ID + "\n",)], "id string").select(is_uuid_text(F.col("id")).alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False]
