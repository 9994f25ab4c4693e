"""Mixing sources to target sizes by repeating or leaving out whole documents.

Every document of a source gets the same expected number of copies.  Its whole
part is given to all; the fractional parts are settled by pivotal rounding:
two documents trade expected words until one of them has a whole number of
copies, and the other goes on to the next trade.  A trade changes neither the
expectation of a document nor the words of the pair, so a source misses its
target by less than its last open document.

Documents trade in small blocks first.  What a block leaves open trades with
that of other blocks, level by level, until one document per source is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

# Documents that trade in one block, on average.
BLOCK = 64

# A fraction this close to 0 or 1 counts as settled.
SETTLED = 1e-9


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2),
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times the total size by them.  A target stops at ``most``
    times its source's size; what is left over is shared again by weight among
    the others until no target is above its limit.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(number, F.lit(len(weights))) + 1).cast("int"))
    # With sources ordered by the level at which they fill up (size per weight),
    # those before the first one that stays below its limit are full.
    ranked = sizes.withColumn("_weight", weight.cast("double")).withColumn("_limit", F.col("source_size") * most)
    by_level = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, on = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = ((total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(on))
    levelled = ranked.withColumn("_level", level)
    first_open = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))).over(Window.partitionBy())
    return (levelled.withColumn("_level", first_open)
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("_level") * F.col("_weight"), F.col("_limit")), F.col("_limit")).alias("target")))


def _uniform(seed: int, *cols: str | Column) -> Column:
    """A repeatable number in [0, 1) for the given values."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 52)) / float(1 << 52)


def _trade(state: Column, unit: Column) -> Column:
    """Let the open document of ``state`` trade with ``unit``; one of them is settled and noted."""
    a, b = state["open"], unit
    fa, fb, wa, wb = a["fraction"], b["fraction"], a["size"], b["size"]
    # a can rise by what b gives up, or fall by what b takes on, in words.
    up = F.least((1 - fa) * wa, fb * wb)
    down = F.least(fa * wa, (1 - fb) * wb)
    a_up = b["draw"] * (up + down) < down
    words = F.when(a_up, up).otherwise(-down)
    new_a, new_b = fa + words / wa, fb - words / wb
    a_done = (new_a < SETTLED) | (new_a > 1 - SETTLED)

    def unit_with(old: Column, fraction: Column) -> Column:
        return F.struct(old["id"].alias("id"), old["size"].alias("size"), fraction.alias("fraction"), old["draw"].alias("draw"))

    done = F.when(a_done, unit_with(a, F.round(new_a))).otherwise(unit_with(b, F.round(new_b)))
    still = F.when(a_done, unit_with(b, new_b)).otherwise(unit_with(a, new_a))
    return F.struct(still.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))


def pivotal_rounding(units: DataFrame, seed: int = 0) -> DataFrame:
    """``source``, ``id`` and ``chosen`` (0 or 1) for units with ``id``, ``source``, ``size`` > 0 and ``fraction``.

    The sum of size times chosen stays near that of size times fraction in each
    source.  The same rows give the same result, however they are partitioned.
    """
    settled = (F.col("fraction") < SETTLED) | (F.col("fraction") > 1 - SETTLED)
    columns = ["source", "id", "size", "fraction"]
    units = materialize(units.select(*columns), "mix-units")
    results = units.where(settled).select("source", "id", F.round("fraction").cast("int").alias("chosen"))
    left, level = units.where(~settled), 0
    while True:
        counts = left.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        counts = materialize(counts, "mix-counts")
        if not counts.where("n > 1").limit(1).count():
            break
        level += 1
        blocks = F.ceil(F.col("n") / BLOCK)
        member = F.struct("id", "size", "fraction", _uniform(seed + level, "id").alias("draw"))
        gathered = (left.join(counts, left["source"].eqNullSafe(counts["source"]))
                    .select(left["source"], F.pmod(F.xxhash64(F.lit(seed - level), "id"), blocks).alias("block"), member.alias("unit"))
                    .groupBy("source", "block").agg(F.sort_array(F.collect_list("unit")).alias("units")))
        start = F.struct(F.element_at("units", 1).alias("open"), F.slice("units", 1, 0).alias("done"))
        traded = gathered.select("source", F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, _trade).alias("end"))
        traded = materialize(traded.select("source", "end.*"), "mix-level")
        results = results.unionByName(traded.select("source", F.explode("done").alias("unit"))
                                      .select("source", "unit.id", F.col("unit.fraction").cast("int").alias("chosen")))
        left = traded.select("source", "open.id", "open.size", "open.fraction")
        ended = (F.col("fraction") < SETTLED) | (F.col("fraction") > 1 - SETTLED)
        results = results.unionByName(left.where(ended).select("source", "id", F.round("fraction").cast("int").alias("chosen")))
        left = left.where(~ended)
    last = left.select("source", "id", (_uniform(seed, "id") < F.col("fraction")).cast("int").alias("chosen"))
    return results.unionByName(last)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times the mix takes each document.

    Targets are those of :func:`source_targets`.  Rows that share source and id
    are taken equally often.  Null sources form one source; a null size counts
    as zero, and documents of size zero get the whole part of the expected
    copies only.
    """
    clash = {"source_size", "target", "copies"} & set(docs.columns)
    if clash:
        raise ValueError(f"rename these columns first: {sorted(clash)}")
    unit = (docs.groupBy(F.col(source_col).alias("source"), F.col(id_col).alias("id"))
            .agg(F.coalesce(F.sum(size_col), F.lit(0)).cast("double").alias("size")))
    unit = materialize(unit, "mix-documents")
    sizes = unit.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, share, weights, most), "mix-targets")
    expected = (unit.join(targets, unit["source"].eqNullSafe(targets["source"])).drop(targets["source"])
                .withColumn("expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
                .withColumn("whole", F.floor(F.col("expected") + SETTLED).cast("int")))
    open_units = (expected.where("size > 0")
                  .select("source", "id", "size", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)).alias("fraction")))
    chosen = pivotal_rounding(open_units, seed).select(F.col("source").alias("_source"), F.col("id").alias("_id"), "chosen")
    copies = (expected.join(chosen, F.col("source").eqNullSafe(F.col("_source")) & F.col("id").eqNullSafe(F.col("_id")), "left")
              .select(F.col("source").alias("_source"), F.col("id").alias("_id"),
                      F.col("source_size").cast("long").alias("source_size"), "target",
                      (F.col("whole") + F.coalesce("chosen", F.lit(0))).alias("copies")))
    copies = materialize(copies, "mix-copies")
    return (docs.join(copies, docs[source_col].eqNullSafe(F.col("_source")) & docs[id_col].eqNullSafe(F.col("_id")))
            .select(*[docs[c] for c in docs.columns], "source_size", "target", "copies"))
