"""Merging people who were registered as several identities.

A merge plan names one ID to keep for each person.  Carrying it out gives the
registry, the audit store and the public table that ID, and keeps a table of
the replaced ones, so that earlier snapshots can still be recreated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import IDENTITY
from tessera.functions.names import normal_name
from tessera.operators.components import connected_components
from tessera.session import materialize

KEY = list(IDENTITY)


def same_person(registry: DataFrame) -> DataFrame:
    """Registry identities that belong to a person with several, with the ``person`` they belong to.

    Identities are linked by a shared ID, or by one birth date and one normal
    form of the name.  Links go from identities to what they share, so that a
    value shared by many is a star and never all pairs.
    """
    no_date = F.lit("1970-01-01").cast("date")
    rows = registry.select(*KEY, F.struct(F.lit("identity").alias("kind"), "dob", "name").alias("node"), "patient_id",
                           normal_name(F.col("name")).alias("normal"))
    shared = [
        rows.select("node", F.struct(F.lit("id").alias("kind"), no_date.alias("dob"), F.col("patient_id").alias("name")).alias("link")),
        rows.select("node", F.struct(F.lit("name").alias("kind"), "dob", F.col("normal").alias("name")).alias("link")),
    ]
    links = materialize(shared[0].unionByName(shared[1]), "identity-links")
    joining = links.groupBy("link").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least <> most")
    found = connected_components(links.join(joining.select("link"), "link", "left_semi").select("node", "link"))
    return (found.where("node.kind = 'identity'")
            .select("node.name", "node.dob", F.col("root").alias("person")))


def registry_merge_plan(registry: DataFrame, compacted: DataFrame) -> DataFrame:
    """For each identity of a person with several: the ID to keep and the stored records affected.

    ``canonical_id`` is the person's ID that was registered first, on a tie the
    smallest.  ``stored_records`` counts the audit records of exactly this
    identity and ``records_to_move`` those under another ID.  Records are
    counted per identity and ID before the join, so a person who sends a large
    share of them doesn't skew it.
    """
    people = materialize(registry.join(same_person(registry), KEY), "people")
    kept = people.groupBy("person").agg(F.min(F.struct("registered_ts", "patient_id"))["patient_id"].alias("canonical_id"))
    plan = people.join(kept, "person").select(*KEY, "patient_id", "canonical_id")
    stored = compacted.groupBy(*KEY, F.col("patient_id").alias("stored_id")).agg(F.count(F.lit(1)).alias("records"))
    elsewhere = F.col("stored_id") != F.col("canonical_id")
    return (plan.join(stored, KEY, "left").groupBy(*KEY, "patient_id", "canonical_id")
            .agg(F.coalesce(F.sum("records"), F.lit(0)).alias("stored_records"),
                 F.coalesce(F.sum(F.when(elsewhere, F.col("records"))), F.lit(0)).alias("records_to_move"))
            .select(*KEY, "patient_id", "canonical_id", (F.col("patient_id") != F.col("canonical_id")).alias("repoint"),
                    "stored_records", "records_to_move"))


def replaced_ids(plan: DataFrame) -> DataFrame:
    """Each planned ``patient_id`` with its ``canonical_id``, once."""
    return plan.select("patient_id", "canonical_id").distinct()


def merged_registry(registry: DataFrame, plan: DataFrame) -> DataFrame:
    """The registry with the canonical ID in every planned row, otherwise unchanged."""
    ids = plan.where("repoint").select(*KEY, "canonical_id")
    return (registry.join(ids, KEY, "left")
            .withColumn("patient_id", F.coalesce("canonical_id", "patient_id")).select(*registry.columns))


def merged_audit(compacted: DataFrame, plan: DataFrame) -> DataFrame:
    """Audit records under their new IDs, otherwise unchanged.

    The record's exact identity decides first, then its ID.  ``plan`` must be
    stored: then both sides of each join come straight from a shuffle, and Spark
    can split a person with very many records.
    """
    by_identity = plan.select(*KEY, F.col("canonical_id").alias("_by_identity"))
    by_id = materialize(replaced_ids(plan), "replaced-ids").withColumnRenamed("canonical_id", "_by_id")
    return (compacted.join(by_identity, KEY, "left").join(by_id, "patient_id", "left")
            .withColumn("patient_id", F.coalesce("_by_identity", "_by_id", "patient_id")).select(*compacted.columns))


def merged_public(public: DataFrame, audit: DataFrame, plan: DataFrame) -> DataFrame:
    """The public table after the merge: one row per ID of either table.

    ``audit`` is the merged audit store; an ID's latest record gives its colour.
    An ID without records keeps its public colour.  If several public rows meet
    in one ID, the row that already had it wins, else the smallest old ID.
    """
    moved = public.join(replaced_ids(plan), "patient_id", "left")
    new_id = F.coalesce("canonical_id", "patient_id")
    stored = moved.groupBy(new_id.alias("id")).agg(
        F.min(F.struct((new_id != F.col("patient_id")).alias("moved"), "patient_id", "favorite_color")).alias("stored"))
    latest = audit.groupBy(F.col("patient_id").alias("id")).agg(
        F.max(F.struct("ingest_ts", "record_id", "favorite_color")).alias("latest"))
    return stored.join(latest, "id", "full").select(
        F.col("id").alias("patient_id"),
        F.when(F.col("latest").isNotNull(), F.col("latest.favorite_color"))
        .otherwise(F.col("stored.favorite_color")).alias("favorite_color"))
