"""Ordered scans within key groups that stay parallel when one key is hot.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a person who sends a third of all messages, or a topic with a dozen
partitions, would serialise the job.  Here the rows are first range-partitioned
on (key, order): Spark samples the full sort key, so a hot key's rows are cut
into several contiguous chunks of similar size.  Windows then run per
(key, chunk), and the only values that cross a chunk boundary come from a
table with one row per chunk, which is bounded by the partition count and
therefore safe to broadcast.

Because chunks are contiguous in (key, order), any subset of a chunked frame
(for example after a filter) still has ordered chunks, so several scans can
share one chunking and one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def chunk_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   chunks: int | None = None) -> DataFrame:
    """Add a ``_chunk`` column: the range partition of the row in (keys, order).

    ``chunks`` defaults to ``spark.sql.shuffle.partitions``.  The sort key must
    be unique (ties would let equal rows straddle a boundary in either order).

    Range bounds come from sampling, so two executions of the same plan may
    cut the rows differently.  Every later step must see one assignment, so
    the chunked rows are materialised once: persisted, then checkpointed to
    the shared checkpoint folder (this runs a job).  The checkpoint also keeps
    upstream work, such as compaction, from being recomputed by each branch.
    """
    from tessera.session import shared_dir

    shared_dir(df.sparkSession)
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in (*keys, *order)])
    cached = ranged.withColumn(CHUNK, F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def _keys_struct(keys: Sequence[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{k}").alias(k) for k in keys])


def _boundaries(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                cols: Sequence[str]) -> DataFrame:
    """One row per non-empty chunk: its first and last row's keys and values."""
    fields = list(dict.fromkeys((*keys, *order, *cols)))
    row = F.struct(*[F.col(c) for c in fields])
    return df.groupBy(CHUNK).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))


def previous_values(chunked: DataFrame, keys: Sequence[str], order: Sequence[str],
                    cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` from the previous row of the same key, and ``has_prev``.

    Within a chunk this is ``lag``.  The first row of a (key, chunk) group
    takes the last row of the previous non-empty chunk when that row has the
    same key; otherwise it has no predecessor.
    """
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = chunked.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))

    bounds = _boundaries(chunked, keys, order, cols)
    prior = Window.orderBy(CHUNK)
    carry = bounds.select(CHUNK, F.lag("_last").over(prior).alias("_carry"))
    joined = local.join(F.broadcast(carry), CHUNK, "left")

    same_key = F.coalesce(
        F.struct(*[F.col("_carry")[k].alias(k) for k in keys]) == _keys_struct(keys), F.lit(False))
    from_carry = (F.col("_rn") == 1) & F.col("_carry").isNotNull() & same_key
    out = joined.withColumn("has_prev", (F.col("_rn") > 1) | from_carry)
    for c in cols:
        out = out.withColumn(f"{prefix}{c}",
                             F.when(F.col("_rn") > 1, F.col(f"_lag_{c}"))
                             .when(from_carry, F.col("_carry")[c]))
    return out.drop("_rn", "_carry", *[f"_lag_{c}" for c in cols])


def next_values(chunked: DataFrame, keys: Sequence[str], order: Sequence[str],
                cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``next_<col>`` from the next row of the same key, and ``has_next``."""
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c).desc() for c in order])
    wf = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = chunked.withColumn("_rn_desc", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_lead_{c}", F.lead(c).over(wf))

    bounds = _boundaries(chunked, keys, order, cols)
    after = Window.orderBy(CHUNK)
    carry = bounds.select(CHUNK, F.lead("_first").over(after).alias("_carry"))
    joined = local.join(F.broadcast(carry), CHUNK, "left")

    same_key = F.coalesce(
        F.struct(*[F.col("_carry")[k].alias(k) for k in keys]) == _keys_struct(keys), F.lit(False))
    from_carry = (F.col("_rn_desc") == 1) & F.col("_carry").isNotNull() & same_key
    out = joined.withColumn("has_next", (F.col("_rn_desc") > 1) | from_carry)
    for c in cols:
        out = out.withColumn(f"{prefix}{c}",
                             F.when(F.col("_rn_desc") > 1, F.col(f"_lead_{c}"))
                             .when(from_carry, F.col("_carry")[c]))
    return out.drop("_rn_desc", "_carry", *[f"_lead_{c}" for c in cols])


def running_max_before(chunked: DataFrame, keys: Sequence[str], order: Sequence[str],
                       col: str, out: str = "max_before") -> DataFrame:
    """Add ``max_before``: the greatest ``col`` over earlier rows of the same key.

    Inside a chunk it is a running window.  For the chunk's first key, the
    maximum over earlier chunks whose last key is the same comes from the
    per-chunk table, with a running maximum over that small table.
    """
    w = (Window.partitionBy(*keys, CHUNK).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = chunked.withColumn("_local_max", F.max(col).over(w))

    first_key = F.min(F.struct(*[F.col(c) for c in (*keys, *order)]))
    last_row = F.max(F.struct(*[F.col(c) for c in (*keys, *order)]))
    per_chunk = chunked.groupBy(CHUNK).agg(first_key.alias("_first"), last_row.alias("_last"))
    # Maximum of ``col`` among the rows of each chunk's last key.
    last_keys = per_chunk.select(CHUNK, *[F.col("_last")[k].alias(k) for k in keys])
    last_key_max = (chunked.join(F.broadcast(last_keys), [CHUNK, *keys], "left_semi")
                    .groupBy(CHUNK).agg(F.max(col).alias("_last_key_max")))
    table = per_chunk.join(last_key_max, CHUNK, "left")
    last_key = F.struct(*[F.col("_last")[k].alias(k) for k in keys])
    table = table.withColumn("_last_key", last_key)
    by_last_key = Window.partitionBy("_last_key").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0)
    table = table.withColumn("_run", F.max("_last_key_max").over(by_last_key))
    prior = Window.orderBy(CHUNK)
    carry = table.select(
        CHUNK,
        F.struct(*[F.col("_first")[k].alias(k) for k in keys]).alias("_first_key"),
        F.lag("_last_key").over(prior).alias("_prev_last_key"),
        F.lag("_run").over(prior).alias("_prev_run"),
    )
    carry = carry.select(
        CHUNK, "_first_key",
        F.when(F.col("_prev_last_key") == F.col("_first_key"), F.col("_prev_run")).alias("_carried"),
    )
    joined = local.join(F.broadcast(carry), CHUNK, "left")
    is_first_key = F.coalesce(_keys_struct(keys) == F.col("_first_key"), F.lit(False))
    carried = F.when(is_first_key, F.col("_carried"))
    result = F.greatest(F.col("_local_max"), carried)
    return joined.withColumn(out, result).drop("_local_max", "_first_key", "_carried")
