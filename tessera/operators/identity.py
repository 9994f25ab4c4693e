"""Identity resolution: the exact (name, dob) pair to one persistent patient ID.

Matching is exact: no trimming, case folding or Unicode normalisation.  Keys
never become query text; lookups are joins, so apostrophes and other
characters in names are harmless.

Joins between records and identities shuffle on (name, dob).  One person can
send a large share of all messages, so the identity-level work (distinct keys,
registry lookups, ID minting) runs on the distinct keys, which a map-side
partial aggregate collapses before any shuffle.  Only the final join back to
the records sees the hot key.  Inside a micro-batch the identity map is
broadcast behind a row-count check (a batch has no more identities than
records), so records are not shuffled at all.  Over a whole topic, adaptive
execution broadcasts the identity side only when its measured size is under
the threshold, and otherwise splits the skewed partition
(``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import IDENTITY, TEST_ID_KEY
from tessera.functions.ids import is_uuid_text, keyed_patient_id, random_patient_id
from tessera.functions.times import utc_day
from tessera.session import materialize

KEY = list(IDENTITY)


def registry_ids(registry: DataFrame) -> DataFrame:
    """The registry's (name, dob, patient_id), one row per identity.

    The registry key is (name, dob); duplicates of a key are copies, so one is
    kept.  The aggregate shuffles on the key, which the join that follows
    reuses.
    """
    return (registry.select(*KEY, "patient_id")
            .groupBy(*KEY).agg(F.min("patient_id").alias("patient_id")))


def stored_ids(registry: DataFrame) -> DataFrame:
    """``registry_ids``, stored first.

    Spark splits the records of a person with very many of them only if no
    aggregate stands between the join and the shuffle of the other side.
    """
    return materialize(registry_ids(registry), "registry-ids")


def distinct_keys(records: DataFrame) -> DataFrame:
    """The distinct identities among records (never collected to the driver)."""
    return records.select(*KEY).distinct()


def distinct_identities(valid: DataFrame) -> DataFrame:
    """Each distinct identity of the valid records with its record count."""
    return valid.groupBy(*KEY).agg(F.count(F.lit(1)).alias("records"))


def lookup_registry(registry: DataFrame, valid: DataFrame) -> DataFrame:
    """Registry rows whose identity occurs among the valid records (a semi-join)."""
    return (registry.select(*KEY, "patient_id")
            .join(distinct_keys(valid), KEY, "left_semi"))


def find_patient(registry: DataFrame, name: str, dob) -> DataFrame:
    """The registry row of one exact identity, or no row.  Both filters reach the scan."""
    return (registry.where((F.col("name") == F.lit(name)) & (F.col("dob") == F.lit(dob).cast("date")))
            .select(*KEY, "patient_id"))


def match_identities(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Each valid record with the registry ID of its identity, or null.

    A left join against one row per registry key: no record is dropped or
    repeated.
    """
    return (valid.join(stored_ids(registry), KEY, "left")
            .select("record_id", "ingest_ts", *KEY, "favorite_color", "patient_id"))


def new_patient_records(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid records of people not in the registry (an anti-join)."""
    return (valid.join(registry.select(*KEY), KEY, "left_anti")
            .select("record_id", "ingest_ts", *KEY, "favorite_color"))


def known_patient_records(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid records of registered people, with only their ID and colour."""
    return (valid.join(stored_ids(registry), KEY, "inner")
            .select("record_id", "ingest_ts", "patient_id", "favorite_color"))


def new_identities(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct identities of the valid records that the registry lacks."""
    return distinct_keys(valid).join(registry.select(*KEY), KEY, "left_anti")


def mint_ids(keys: DataFrame, id_mode: str = "random", id_key: str | None = None) -> DataFrame:
    """Give each distinct identity one new ID (random v4 UUID or keyed HMAC).

    IDs are assigned to distinct keys, never per record, so a person who
    appears twice in the input still gets one ID.  Random IDs change on every
    evaluation; store them and read them back before use.
    """
    if id_mode == "keyed":
        pid = keyed_patient_id(F.col("name"), F.col("dob"), id_key or TEST_ID_KEY)
    else:
        pid = random_patient_id()
    return keys.select(*KEY, pid.alias("patient_id"))


def keyed_patient_ids(valid: DataFrame, registry: DataFrame, key: str = TEST_ID_KEY) -> DataFrame:
    """Repeatable IDs for new identities: HMAC-SHA256 of ``yyyy-MM-dd|name`` under ``key``."""
    return mint_ids(new_identities(valid, registry), "keyed", key)


def attach_ids(records: DataFrame, id_map: DataFrame) -> DataFrame:
    """Join records to an identity -> ID map with one row per identity."""
    return records.join(id_map.select(*KEY, "patient_id"), KEY, "inner")


def new_identities_per_day(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """New identities counted on the UTC day of their first valid record.

    Records are reduced to one row per identity before the join, so a person
    with very many records does not skew it.
    """
    first = valid.groupBy(*KEY).agg(F.min(F.struct("ingest_ts", "record_id")).alias("first"))
    new = first.join(registry.select(*KEY), KEY, "left_anti")
    return (new.groupBy(utc_day(F.col("first.ingest_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("new_identities")))


def lost_identities(registry: DataFrame, compacted: DataFrame) -> DataFrame:
    """Identities of the audit store that the registry lacks, as registry rows.

    Each takes the ID of its first stored record (earliest ``committed_ts``,
    then least ``record_id``), registered at that time.  Records are reduced to
    one row per identity before the join.
    """
    first = compacted.groupBy(*KEY).agg(F.min(F.struct("committed_ts", "record_id", "patient_id")).alias("first"))
    return (first.join(registry.select(*KEY), KEY, "left_anti")
            .select(*KEY, "first.patient_id", F.col("first.committed_ts").alias("registered_ts")))


# --- Loading identities from other systems -------------------------------------------

def import_reject_reason() -> F.Column:
    """Why a registry import row cannot be loaded, first that applies, or null."""
    return (F.when(F.col("name").isNull(), F.lit("missing_name"))
            .when(F.col("dob").isNull(), F.lit("missing_dob"))
            .when(F.col("patient_id").isNull(), F.lit("missing_patient_id"))
            .when(~is_uuid_text(F.col("patient_id")), F.lit("invalid_patient_id")))


def invalid_import_rows(imports: DataFrame) -> DataFrame:
    """Import rows that cannot be loaded, with the reason."""
    return (imports.select("import_id", import_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def accepted_imports(imports: DataFrame) -> DataFrame:
    """Import rows that can be loaded, with their ID in lower case."""
    return (imports.where(import_reject_reason().isNull())
            .withColumn("patient_id", F.lower("patient_id")))


def imported_identities(registry: DataFrame, imports: DataFrame) -> DataFrame:
    """The registry rows that the import rows add; on a key conflict the stored row wins.

    A new identity takes the smallest of its accepted IDs.  An ID already held
    by another identity is still accepted.
    """
    return (accepted_imports(imports).groupBy(*KEY).agg(F.min("patient_id").alias("patient_id"))
            .join(registry.select(*KEY), KEY, "left_anti"))


def registry_import_conflicts(registry: DataFrame, imports: DataFrame) -> DataFrame:
    """Accepted import rows naming a stored identity but bringing a different ID."""
    stored = registry_ids(registry).withColumnRenamed("patient_id", "stored_patient_id")
    return (accepted_imports(imports).join(stored, KEY, "inner")
            .where(F.col("patient_id") != F.col("stored_patient_id"))
            .select("import_id", *KEY, "stored_patient_id",
                    F.col("patient_id").alias("imported_patient_id"), "source_system"))
