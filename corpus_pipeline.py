"""From raw documents to token files: the corpus pipeline.

``STAGES`` names the steps in order.  Each takes the session, the documents
left so far and the folder of the other tables, and returns the documents that
go on; the last one returns what the token files hold.

Document ids may be null or repeated.  The first stage therefore numbers the
rows in a column ``tessera_row_id``, and what it returns is stored, so that the
later stages can tell rows apart.  Input columns of this name are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import contaminated
from tessera.llm.jobs import good_documents, stored_tokens
from tessera.llm.mixing import mix_sources
from tessera.llm.quality import quality_verdicts
from tessera.llm.simhash import simhash_groups
from tessera.llm.words import word_count
from tessera.session import materialize
from tessera.sources.tables import read_table


ROW = "tessera_row_id"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep, with a row number.  Input columns named like a verdict are kept."""
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != ROW]).alias("whole_row"))
    return (quality_verdicts(rows, good_documents(spark, tables_dir)).where("kept")
            .select("whole_row.*", F.monotonically_increasing_id().alias(ROW)))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored row number, made here if they have none."""
    if ROW in docs.columns:
        return docs
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, null last."""
    rows = numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    groups = simhash_groups(rows.select(place.alias("place"), "text"), "place")
    others = groups.where("id <> component").select(f"id.{ROW}")
    return rows.join(others, ROW, "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    rows = numbered(docs)
    leaks = contaminated(rows, read_table(spark, tables_dir, "benchmark"), ROW).select(F.col("id").alias(ROW)).distinct()
    return rows.join(leaks, ROW, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their targets."""
    # Id and text together name a document; unlike row numbers, they don't depend on how the rows are stored.
    key = F.xxhash64("doc_id", "text")
    sized = docs.select(key.alias("mixed_document"), F.col("source").alias("mixed_source"), word_count(F.col("text")).alias("size"))
    sized = materialize(sized.groupBy("mixed_source", "mixed_document").agg(F.sum("size").alias("size")), "document-sizes")
    copies = mix_sources(sized, "mixed_document", "mixed_source").where("copies > 0").select("mixed_source", "mixed_document", "copies")
    return (docs.join(copies, (key == F.col("mixed_document")) & docs["source"].eqNullSafe(F.col("mixed_source")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))


def store_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token files of the mix, described document by document."""
    return stored_tokens(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("token files", store_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
