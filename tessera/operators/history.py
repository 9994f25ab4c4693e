"""Audit-store history: compaction, the public table, versions and snapshots.

Record order is (ingest_ts, record_id).  "Latest per patient" is always a
``max`` over a struct led by the order columns: a hash aggregate with a
map-side partial step, so a patient with a huge share of records is reduced
before the shuffle.  Version periods need each record's predecessor, which
``tessera.operators.sequence`` computes without sending a hot patient to one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import chunk_in_order, next_values, previous_values, running_max_before
from tessera.session import materialize

AUDIT_COLUMNS = ("record_id", "ingest_ts", "name", "dob", "favorite_color",
                 "patient_id", "batch_id", "committed_ts")
ORDER = ("ingest_ts", "record_id")


def compact_audit_history(audit: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record: the copy with the earliest ``committed_ts``, then least ``batch_id``.

    Replayed batches store their rows again; this keeps the first stored copy,
    with its columns as stored.  ``columns`` limits the carried columns to what
    the caller needs: the copy is chosen inside one ``min(struct)``, which the
    optimizer cannot prune, so unneeded names and dates would otherwise cross
    the shuffle.
    """
    wanted = list(columns) if columns else list(AUDIT_COLUMNS)
    rest = [c for c in AUDIT_COLUMNS if c in wanted and c not in ("record_id", "committed_ts", "batch_id")]
    first = F.min(F.struct("committed_ts", "batch_id", *rest)).alias("c")
    out = (audit.groupBy("record_id").agg(first)
           .select("record_id", *[F.col(f"c.{c}").alias(c) for c in rest],
                   F.col("c.batch_id").alias("batch_id"), F.col("c.committed_ts").alias("committed_ts")))
    return out.select(*[c for c in AUDIT_COLUMNS if c in wanted])


def rewrite_compacted(spark: SparkSession, audit: DataFrame, target: str,
                      target_file_rows: int = 2_000_000) -> DataFrame:
    """Write the compacted audit store to ``target`` as fewer, larger files, and read it back.

    Rows are range-partitioned on (patient_id, ingest_ts, record_id), so each
    file holds whole runs of a patient's history and Parquet row-group
    statistics let patient lookups skip most of the data.  Readers see exactly
    the rows of ``compact_audit_history``.
    """
    compacted = compact_audit_history(audit)
    rows = compacted.count()
    files = max(1, -(-rows // target_file_rows))
    (compacted.repartitionByRange(files, "patient_id", "ingest_ts", "record_id")
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)


def _latest(order_cols: Sequence[str], value: str) -> Column:
    return F.max(F.struct(*order_cols, F.col(value).alias("_v")))["_v"]


def _earliest(order_cols: Sequence[str], value: str) -> Column:
    return F.min(F.struct(*order_cols, F.col(value).alias("_v")))["_v"]


def rebuild_public(compacted: DataFrame) -> DataFrame:
    """One row per patient with the colour of their latest record; a null latest colour stays null."""
    return compacted.groupBy("patient_id").agg(_latest(ORDER, "favorite_color").alias("favorite_color"))


def first_public(compacted: DataFrame) -> DataFrame:
    """First-wins variant: each patient keeps the colour of their first record."""
    return compacted.groupBy("patient_id").agg(_earliest(ORDER, "favorite_color").alias("favorite_color"))


def upsert_public(public: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge latest colours into a stored public table.

    Patients in ``latest`` take its colour, null included; other stored rows
    stay.  Running it again on its own output changes nothing.
    """
    stored = public.select("patient_id", F.col("favorite_color").alias("_stored"))
    fresh = latest.select("patient_id", F.col("favorite_color").alias("_fresh"), F.lit(True).alias("_has"))
    merged = stored.join(fresh, "patient_id", "full")
    return merged.select(
        "patient_id",
        F.when(F.col("_has"), F.col("_fresh")).otherwise(F.col("_stored")).alias("favorite_color"),
    )


def public_as_of_batch(compacted: DataFrame, batch_id: int) -> DataFrame:
    """The public table as stored after ``batch_id``: latest record among batches up to it."""
    return rebuild_public(compacted.where(F.col("batch_id") <= batch_id))


def snapshot_as_of(compacted: DataFrame, at: Column) -> DataFrame:
    """Each patient's colour at one moment: latest record with ``ingest_ts <= at``.

    Equal to the version of ``version_history`` whose half-open period holds
    ``at``; computed as a filtered partial aggregate, with the filter pushed to
    the scan.
    """
    return rebuild_public(compacted.where(F.col("ingest_ts") <= at))


def snapshot_diff(compacted: DataFrame, t1: Column, t2: Column) -> DataFrame:
    """Patients present at ``t2`` who were absent at ``t1`` or whose colour changed.

    Both snapshots come from one aggregation pass over the records.
    """
    row = F.struct("ingest_ts", "record_id", "favorite_color")
    states = (compacted.where(F.col("ingest_ts") <= t2)
              .groupBy("patient_id")
              .agg(F.max(F.when(F.col("ingest_ts") <= t1, row)).alias("s1"), F.max(row).alias("s2")))
    return (states
            .select("patient_id",
                    F.col("s1").isNotNull().alias("existed_before"),
                    F.col("s1.favorite_color").alias("color_before"),
                    F.col("s2.favorite_color").alias("color_after"))
            .where(~F.col("existed_before") | ~F.col("color_before").eqNullSafe(F.col("color_after"))))


def daily_color_counts(compacted: DataFrame, first_moment: Column, moments: int,
                       step_seconds: int = 86_400) -> DataFrame:
    """Patients per colour at each of ``moments`` evenly spaced moments.

    Each record falls in the bucket of the first moment at or after it.  A
    partial aggregate keeps each patient's latest record per bucket (at most
    ``moments`` rows per patient), and those few rows are carried forward to
    the later moments, so no patient's full history is gathered in one place.
    """
    step = step_seconds * 1_000_000
    start = F.unix_micros(first_moment)
    offset = F.unix_micros(F.col("ingest_ts")) - start
    bucket = F.when(offset <= 0, F.lit(0)).otherwise(F.ceil(offset / F.lit(step))).cast("int")
    row = F.struct("ingest_ts", "record_id", "favorite_color")
    latest = (compacted.where(bucket < moments)
              .groupBy("patient_id", bucket.alias("bucket")).agg(F.max(row).alias("r")))
    w = Window.partitionBy("patient_id").orderBy("bucket")
    spans = latest.withColumn("_until", F.coalesce(F.lead("bucket").over(w) - 1, F.lit(moments - 1)))
    per_moment = spans.select(
        F.explode(F.sequence(F.col("bucket"), F.col("_until"))).alias("k"),
        F.col("r.favorite_color").alias("favorite_color"),
    )
    as_of = F.timestamp_micros(start + F.col("k").cast("long") * F.lit(step))
    return (per_moment.groupBy(as_of.alias("as_of"), "favorite_color")
            .agg(F.count(F.lit(1)).alias("patients")))


def snapshot_revisions(compacted: DataFrame, first_moment: Column, moments: int,
                       step_seconds: int = 86_400) -> DataFrame:
    """Patients whose colour at a past moment differs from what readers could see at that moment.

    A record counts from its ``ingest_ts`` in the snapshot as it stands now,
    but readers saw it only from ``committed_ts``.  Both states of every moment
    come from one aggregation, which keeps two records per patient and moment.
    """
    row = F.struct("ingest_ts", "record_id", "favorite_color")
    at = [F.timestamp_micros(F.unix_micros(first_moment) + F.lit(k * step_seconds * 1_000_000)) for k in range(moments)]
    states = compacted.where(F.col("ingest_ts") <= at[-1]).groupBy("patient_id").agg(*[
        F.max(F.when(F.greatest(*seen) <= moment, row)).alias(f"{name}{k}")
        for k, moment in enumerate(at)
        for name, seen in (("now", ("ingest_ts", "ingest_ts")), ("then", ("ingest_ts", "committed_ts")))])
    each = F.array(*[F.struct(moment.alias("as_of"), F.col(f"then{k}").alias("then"), F.col(f"now{k}").alias("now"))
                     for k, moment in enumerate(at)])
    then = F.col("then").isNotNull()
    return (states.select("patient_id", F.inline(each)).where(F.col("now").isNotNull())
            .where(~then | ~F.col("then.favorite_color").eqNullSafe(F.col("now.favorite_color")))
            .select("as_of", "patient_id", then.alias("known_then"), F.col("then.favorite_color").alias("color_then"),
                    F.col("now.favorite_color").alias("color_now")))


def public_change_feed(compacted: DataFrame) -> DataFrame:
    """What each ingest batch changed in the public table: new patients and new colours.

    Each patient's records are first reduced to the latest one per batch.  The
    public colour after a batch is that of the latest record so far, so late
    records change nothing.  The running maximum over batches is an ordered
    scan that stays parallel for a patient with very many batches.
    """
    row = F.struct("ingest_ts", "record_id", "favorite_color")
    latest = compacted.groupBy("patient_id", "batch_id").agg(F.max(row).alias("row"))
    chunked = chunk_in_order(latest, ["patient_id"], ["batch_id"])
    states = running_max_before(chunked, ["patient_id"], ["batch_id"], "row", "before")
    before, after = F.col("before.favorite_color"), F.col("row.favorite_color")
    new = F.col("before").isNull()
    return (states.where(new | ((F.col("row") > F.col("before")) & ~before.eqNullSafe(after)))
            .select("batch_id", "patient_id", F.when(new, "insert").otherwise("update").alias("change"),
                    after.alias("favorite_color"), before.alias("previous_color")))


def linkable_patients(compacted: DataFrame, first_moment: Column, moments: int, k: int = 5,
                      step_seconds: int = 86_400) -> DataFrame:
    """Patients of the last snapshot whose colours over all snapshots are shared by fewer than ``k`` patients.

    A sequence is kept as one text per moment, each the hash of the text before
    it and of the colour (or its absence), so rows stay small for any number of
    moments.  Patients are counted per text, and only the few rare texts are
    joined back.
    """
    row = F.struct("ingest_ts", "record_id", "favorite_color")
    at = [F.timestamp_micros(F.unix_micros(first_moment) + F.lit(i * step_seconds * 1_000_000)) for i in range(moments)]
    states = compacted.where(F.col("ingest_ts") <= at[-1]).groupBy("patient_id").agg(*[
        F.max(F.when(F.col("ingest_ts") <= moment, row)).alias(f"state{i}") for i, moment in enumerate(at)])
    text, sequences = F.lit(""), []
    for i, moment in enumerate(at):
        color = F.col(f"state{i}.favorite_color")
        entry = (F.when(F.col(f"state{i}").isNull(), "absent").when(color.isNull(), "null").otherwise(F.concat(F.lit("="), color)))
        text = F.sha2(F.concat(text, entry), 256)
        sequences.append(F.struct(moment.alias("as_of"), text.alias("sequence"), F.col(f"state{i}").isNotNull().alias("present")))
    seen = materialize(states.select("patient_id", F.inline(F.array(*sequences))).where("present").drop("present"), "color-sequences")
    rare = (seen.groupBy("as_of", "sequence").agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") < k))
    linkable = (seen.join(rare, ["as_of", "sequence"]).groupBy("patient_id")
                .agg(F.min("as_of").alias("linkable_since"), F.max(F.struct("as_of", "sharing")).alias("last")))
    return (linkable.where(F.col("last.as_of") == at[-1])
            .select("patient_id", F.col("last.sharing").alias("sharing"), "linkable_since"))


def _openings(compacted: DataFrame) -> DataFrame:
    """Records that open a version, on chunks shared with the validity step."""
    records = compacted.select("patient_id", "ingest_ts", "record_id", "favorite_color")
    chunked = chunk_in_order(records, ["patient_id"], list(ORDER))
    with_prev = previous_values(chunked, ["patient_id"], list(ORDER), ["favorite_color"])
    changed = ~F.col("favorite_color").eqNullSafe(F.col("prev_favorite_color"))
    return with_prev.where(~F.col("has_prev") | changed)


def version_rows(records: DataFrame) -> DataFrame:
    """``version_history`` with the opening record's ``record_id``, and whether it is the patient's first (``leads``)."""
    opens = _openings(records)
    with_next = next_values(opens, ["patient_id"], list(ORDER), ["ingest_ts"])
    return with_next.select("patient_id", "favorite_color", F.col("ingest_ts").alias("valid_from"),
                            F.col("next_ingest_ts").alias("valid_to"), "record_id", (~F.col("has_prev")).alias("leads"))


def version_history(compacted: DataFrame) -> DataFrame:
    """Versions with half-open periods ``[valid_from, valid_to)``, one per colour change.

    A version opens at a patient's first record and at each record whose
    colour differs (null-safely) from the previous record's.  ``valid_to`` is
    the next version's ``valid_from``, null for the last.  Tied timestamps can
    give empty periods, which are kept.
    """
    return version_rows(compacted).select("patient_id", "favorite_color", "valid_from", "valid_to")


def color_transition_counts(compacted: DataFrame) -> DataFrame:
    """How often a patient's colour moves from one value to another (null is a value).

    Consecutive versions differ in colour by construction, so each opening
    record after the first carries one transition: from its predecessor's
    colour to its own.
    """
    opens = _openings(compacted).where(F.col("has_prev"))
    return (opens.groupBy(F.col("prev_favorite_color").alias("from_color"),
                          F.col("favorite_color").alias("to_color"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def most_changed_patients(compacted: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` patients with the most versions; ties to the smaller patient_id."""
    counts = _openings(compacted).groupBy("patient_id").agg(F.count(F.lit(1)).alias("versions"))
    return counts.orderBy(F.col("versions").desc(), F.col("patient_id").asc()).limit(top)


def patient_activity_summary(compacted: DataFrame) -> DataFrame:
    """Per patient: first and last record time, records, and distinct non-null colours."""
    return compacted.groupBy("patient_id").agg(
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("favorite_color").alias("colors"),
    )


def patient_audit_trail(compacted: DataFrame, registry: DataFrame, name: str, dob) -> DataFrame:
    """All stored records of one registered identity's patient ID, under any name.

    The identity filter reaches the registry scan and yields at most one ID
    (the registry key is unique), so that side is broadcast.
    """
    ids = (registry.where((F.col("name") == F.lit(name)) & (F.col("dob") == F.lit(dob).cast("date")))
           .select("patient_id").distinct())
    return (compacted.join(F.broadcast(ids), "patient_id", "left_semi")
            .select("record_id", "ingest_ts", "name", "dob", "favorite_color", "batch_id",
                    F.col("committed_ts").alias("first_committed_ts")))
