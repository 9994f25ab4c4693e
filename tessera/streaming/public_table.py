"""The public table as a stored table that the ingest stream keeps current.

Readers load one complete version, whose size depends on the number of
patients and not on how long the stream has run.  Only ``patient_id`` and
``favorite_color`` are published.  A private copy also keeps when each colour
was sent, so that a late record never replaces a newer colour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.stores import latest_version, read_latest_version, remove

ORDER = ("ingest_ts", "record_id")


class PublicTable:
    """Versions of the public table under ``root``, with their private part under ``private_root``.

    The caller numbers the versions by what they hold, so a repeated merge
    finds its version and changes nothing.  ``base`` is the table to start
    from; any record replaces its colours.  The newest ``keep`` versions stay;
    older ones are removed if this object wrote them, and otherwise left alone.
    """

    def __init__(self, spark: SparkSession, root: str, private_root: str, base: DataFrame, keep: int = 3) -> None:
        if keep < 1:
            raise ValueError("at least one version must be kept")
        self.spark, self.root, self.private_root = spark, root.rstrip("/"), private_root.rstrip("/")
        self.keep, self.written = keep, []
        if latest_version(spark, self.root) is None:
            self._store(0, base.select("patient_id", "favorite_color", F.lit(None).cast("timestamp").alias("ingest_ts"),
                                       F.lit(None).cast("long").alias("record_id")))

    def version(self) -> int:
        """The newest complete version."""
        return latest_version(self.spark, self.root)

    def _store(self, version: int, rows: DataFrame) -> None:
        private = f"{self.private_root}/version={version}"
        rows.write.mode("overwrite").parquet(private)
        stored = self.spark.read.schema(rows.schema).parquet(private)
        stored.select("patient_id", "favorite_color").write.mode("overwrite").parquet(f"{self.root}/version={version}")
        self.written.append(version)
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            remove(self.spark, f"{self.private_root}/version={old}")
            remove(self.spark, f"{self.root}/version={old}")

    def merge(self, records: DataFrame, version: int) -> None:
        """Add the records stored since the last merge, as a new ``version``.

        The latest record of a patient in record order gives the colour, null
        included.  A row without a time stands for the starting table and is
        older than any record.  Partial aggregation reduces a patient with very
        many records before the shuffle.
        """
        if version <= self.version():
            return
        columns = ["patient_id", "favorite_color", *ORDER]
        current = self.spark.read.parquet(f"{self.private_root}/version={self.version()}").select(*columns)
        latest = (current.unionByName(records.select(*columns)).groupBy("patient_id")
                  .agg(F.max(F.struct(*ORDER, "favorite_color")).alias("latest")))
        self._store(version, latest.select("patient_id", "latest.favorite_color", "latest.ingest_ts", "latest.record_id"))

    def read(self) -> DataFrame:
        """The newest complete version."""
        return read_latest_version(self.spark, self.root)
