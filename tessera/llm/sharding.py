"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.prefix import running_totals
from tessera.session import materialize


def shard_by_bytes(docs: DataFrame, shards: int, order: list[str], size_col: str = "size") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Documents keep their ``order``.  A document belongs to the shard in whose
    equal share of all bytes its middle lies, so a shard's size is off the
    equal share by one document at most, and a document larger than a share
    leaves shards without rows.  A null size counts as zero; when all sizes
    are zero, everything is in shard 0.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    clash = {"before", "position", "shard", "slot", "_bytes"} & set(docs.columns)
    if clash:
        raise ValueError(f"rename these columns first: {sorted(clash)}")
    sized = docs.withColumn("_bytes", F.coalesce(F.col(size_col), F.lit(0)).cast("long"))
    placed = running_totals(sized, order, "_bytes")
    total = F.lit(sized.agg(F.coalesce(F.sum("_bytes"), F.lit(0))).first()[0])
    middle = F.col("before") + F.col("_bytes") / 2
    share = F.floor(middle * shards / F.greatest(total, F.lit(1)))
    placed = materialize(placed.withColumn("shard", F.least(share, F.lit(shards - 1)).cast("int")), "byte-shards")
    firsts = placed.groupBy("shard").agg(F.min("position").alias("_first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select(*docs.columns, "shard", (F.col("position") - F.col("_first")).alias("slot")))
