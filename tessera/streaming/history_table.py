"""The version history as a stored table that the ingest stream keeps current.

A step writes only what its records change: for each of their patients, the
versions from the first changed one on.  Versions before that, and those of
other patients, stay as they were stored.  What a step reads besides them is
bounded by its oldest record: nothing sent earlier can open or end a version
that the step changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.history import version_rows
from tessera.session import stored_for_now
from tessera.sources.stores import list_subdirs, path_exists, remove

RECORD = ("patient_id", "ingest_ts", "record_id", "favorite_color")
ROWS = "patient_id string, favorite_color string, valid_from timestamp, valid_to timestamp, record_id long, leads boolean"


def _same_patient(a: str, b: str) -> Column:
    return F.col(f"{a}.patient_id").eqNullSafe(F.col(f"{b}.patient_id"))


class HistoryTable:
    """Versions of all patients under ``root``, starting from the stored records ``earlier``.

    ``full=N`` folders hold the whole history after step N, ``change=N``
    folders the tails that step N replaced.  Readers take the newest complete
    ``full`` folder and the complete changes after it, so a step becomes
    visible as a whole.  A new ``full`` folder follows every ``full_every``
    steps, which bounds what readers merge.  Folders that are two full ones
    old are removed if this object wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, earlier: DataFrame, full_every: int = 50) -> None:
        self.spark, self.root, self.full_every = spark, root.rstrip("/"), full_every
        self.earlier, self.written = earlier.select(*RECORD), []
        if not self._steps("full"):
            self._write(version_rows(self.earlier), "full", 0)

    def _steps(self, kind: str) -> list[int]:
        names = [n for n in list_subdirs(self.spark, self.root) if n.startswith(f"{kind}=")]
        return sorted(int(n.split("=", 1)[1]) for n in names if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def _write(self, rows: DataFrame, kind: str, step: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{kind}={step}")
        self.written.append((step, kind))

    def version(self) -> int:
        """The last step that the stored history holds."""
        return max(self._steps("full") + self._steps("change"))

    def _current(self) -> DataFrame:
        """The stored versions that no later step replaced."""
        full = self._steps("full")[-1]
        changes = [step for step in self._steps("change") if step > full]
        rows = self.spark.read.schema(ROWS).parquet(f"{self.root}/full={full}")
        if not changes:
            return rows
        changed = (self.spark.read.schema(f"{ROWS}, change long").option("basePath", self.root)
                   .parquet(*[f"{self.root}/change={step}" for step in changes]))
        tails = changed.where("leads").select("patient_id", "change", F.struct("valid_from", "record_id").alias("since"))
        every = rows.withColumn("change", F.lit(full).cast("long")).unionByName(changed)
        replaced = (_same_patient("row", "tail") & (F.col("tail.change") > F.col("row.change"))
                    & (F.col("tail.since") <= F.struct("row.valid_from", "row.record_id")))
        return every.alias("row").join(tails.alias("tail"), replaced, "left_anti").drop("change")

    def merge(self, records: DataFrame, stored: DataFrame, step: int) -> None:
        """Bring in new ``records``; ``stored`` are those of earlier steps.

        A patient's versions change from the one that holds their first new
        record.  They are derived again from its opening record and all
        records after the first new one.  A repeated step changes nothing.
        """
        if step <= self.version():
            return
        records = records.select(*RECORD)
        firsts = records.groupBy("patient_id").agg(F.min(F.struct("ingest_ts", "record_id")).alias("since"))
        # Stored, so that the joins below can split a patient with very many records.
        with stored_for_now(firsts, "history-firsts") as firsts:
            oldest = firsts.agg(F.min("since").alias("since")).select(F.unix_micros("since.ingest_ts")).first()[0]
            known = self.earlier.unionByName(stored.select(*RECORD))
            if oldest is not None:
                known = known.where(F.col("ingest_ts") >= F.timestamp_micros(F.lit(oldest)))
            later = (known.alias("known").join(firsts.alias("first"), _same_patient("known", "first"))
                     .where(F.struct("known.ingest_ts", "known.record_id") > F.col("first.since")).select("known.*"))
            opening = F.struct(F.col("row.valid_from").alias("ingest_ts"), "row.record_id", "row.favorite_color")
            openings = (self._current().alias("row").join(firsts.alias("first"), _same_patient("row", "first"))
                        .where(F.struct("row.valid_from", "row.record_id") < F.col("first.since"))
                        .groupBy("row.patient_id").agg(F.max(opening).alias("opening")).select("patient_id", "opening.*"))
            self._write(version_rows(openings.unionByName(later).unionByName(records)), "change", step)
        if len([s for s in self._steps("change") if s > self._steps("full")[-1]]) >= self.full_every:
            self._write(self._current(), "full", step)
            self._remove_old()

    def _remove_old(self) -> None:
        kept_from = self._steps("full")[-2]
        for step, kind in [w for w in self.written if w[0] < kept_from or w == (kept_from, "change")]:
            remove(self.spark, f"{self.root}/{kind}={step}")
            self.written.remove((step, kind))

    def read(self) -> DataFrame:
        """One row per version: ``patient_id``, ``favorite_color``, ``valid_from``, ``valid_to``."""
        return self._current().select("patient_id", "favorite_color", "valid_from", "valid_to")
