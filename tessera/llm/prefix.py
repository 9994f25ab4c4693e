"""Running totals over a whole table in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def running_totals(rows: DataFrame, order: list[str | Column], size: str) -> DataFrame:
    """``rows`` with ``before`` (sum of ``size`` over earlier rows) and ``position`` (their number).

    Rows are range-partitioned on ``order`` and stored, so that the cut cannot
    differ between two reads.  Each partition's total is one row; the totals
    before a partition are added to the running sums within it.  ``order``
    should tell all rows apart; rows that tie in it are placed arbitrarily.
    """
    ranged = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    stored = materialize(ranged, "running-totals")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (stored.groupBy("_part").agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_before"),
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before")))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (stored.withColumns({"_sum": F.sum(size).over(within), "_row": F.count(F.lit(1)).over(within)})
            .join(F.broadcast(totals), "_part")
            .withColumns({"before": F.col("_size_before") + F.col("_sum") - F.col(size),
                          "position": F.col("_rows_before") + F.col("_row") - 1})
            .select(*rows.columns, "before", "position"))
