"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _by_smallest_neighbour(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: hang neighbours of each node under the node's smallest neighbour.

    ``larger`` takes the neighbours above the node (the large-star step), else
    those below it (the small-star step).  The smallest neighbours are stored
    before the join, so both its sides come straight from a shuffle and Spark
    can split a node that has very many links.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where(F.col("b") < F.col("a"))
    smallest = materialize(near.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "component-roots")
    hung = near.where(F.col("b") > F.col("a")) if larger else near
    moved = hung.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.unionByName(smallest.select("a", F.col("root").alias("b")))
    return materialize(moved.where(F.col("a") != F.col("b")).distinct(), "component-links")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``root`` (its smallest member).

    ``links`` has two columns of one orderable type, in either direction;
    repeated links, self-links and links with a null end are harmless.
    Alternating large-star and small-star steps shrink a chain of n links in
    about log n rounds, and stop when a round changes nothing.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                         (F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).alias("_real"))
    links = materialize(links.where("_real").drop("_real").distinct(), "component-links")
    before = None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or state[0] == 0:
            break
        before = state
        links = _by_smallest_neighbour(_by_smallest_neighbour(links, larger=True), larger=False)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
