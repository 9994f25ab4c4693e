"""The pseudonymised side: public columns only, small-group checks, samples, re-identification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns the public log may carry.  Names, birth dates and anything derived
# from them are never among them.
PUBLIC_LOG_COLUMNS = ("patient_id", "favorite_color", "ingest_ts", "record_id")
PUBLIC_COLUMNS = ("patient_id", "favorite_color")
IDENTIFYING_COLUMNS = frozenset({"name", "dob", "DOB", "payload", "value"})


def anonymize(df: DataFrame, columns=PUBLIC_LOG_COLUMNS) -> DataFrame:
    """Keep only an allow-list of columns; refuse any identifying column."""
    bad = IDENTIFYING_COLUMNS.intersection(columns)
    if bad:
        raise ValueError(f"refusing identifying columns: {sorted(bad)}")
    return df.select(*columns)


def anonymize_records(compacted: DataFrame) -> DataFrame:
    """Stored records with only ID, colour and record order, for the public log."""
    return anonymize(compacted)


def patients_by_color(public: DataFrame) -> DataFrame:
    """Patients per exact colour (a null colour is its own group)."""
    return public.groupBy("favorite_color").agg(F.count(F.lit(1)).alias("patients"))


def small_color_groups(public: DataFrame, k: int = 5) -> DataFrame:
    """Colour groups with fewer than ``k`` patients, which could single people out."""
    return patients_by_color(public).where(F.col("patients") < k)


def sample_public_rows(public: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest patient_id: a fixed sample for logs, public columns only."""
    return anonymize(public, PUBLIC_COLUMNS).orderBy("patient_id").limit(n)


def sample_json(public: DataFrame, n: int = 5) -> DataFrame:
    """The same sample rendered as JSON lines (null colours kept), for logging."""
    return sample_public_rows(public, n).select(
        F.to_json(F.struct(*PUBLIC_COLUMNS), {"ignoreNullFields": "false"}).alias("json"))


def review_sample(records: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each record kept independently with probability ``fraction``.

    The draw is a hash of (record_id, seed), not a position in a partition, so
    the same seed on the same records gives the same sample however the data
    is partitioned or recomputed.
    """
    unit = (F.pmod(F.xxhash64(F.col("record_id"), F.lit(seed)), F.lit(1 << 53)).cast("double")
            / F.lit(float(1 << 53)))
    return records.where(unit < fraction)


def reidentify_patients(public: DataFrame, registry: DataFrame) -> DataFrame:
    """Public rows mapped back to identities through the registry (authorised use only).

    An ID held by two identities gives two rows; IDs in no registry row give none.
    """
    return (public.select("patient_id", "favorite_color")
            .join(registry.select("patient_id", "name", "dob"), "patient_id", "inner")
            .select("patient_id", "name", "dob", "favorite_color"))
