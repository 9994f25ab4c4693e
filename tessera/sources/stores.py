"""Parquet stores of the ingest job.

Each store is a folder with one ``batch_id=N`` subfolder per micro-batch;
seeds go in ``batch_id=-1``.  Writing a batch overwrites only its own
subfolder, so a replayed batch replaces its rows instead of adding copies.
Readers outside the job see only the seed and the batches that have a
metrics row, which is written after every other store of the batch.

Layout under the store root::

    registry/     name, dob, patient_id                    (identities; sensitive)
    audit/        record_id, ingest_ts, name, dob, favorite_color, patient_id
    quarantine/   record_id, ingest_ts, value, reject_reason (sensitive)
    released/     record_id of quarantined messages that a later batch ingested
    metrics/      one row per committed batch
    attempts/     outcomes of writes that failed, and of later deliveries
    public/       patient_id, favorite_color, ingest_ts, record_id (its own root
                  so access can be granted separately)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_BATCH = -1

REGISTRY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("patient_id", T.StringType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("favorite_color", T.StringType()),
    T.StructField("patient_id", T.StringType()),
])

PUBLIC_LOG_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("favorite_color", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("record_id", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("input_rows", T.LongType()),
    T.StructField("valid_rows", T.LongType()),
    T.StructField("quarantined_rows", T.LongType()),
    T.StructField("duplicate_rows", T.LongType()),
    T.StructField("new_identities", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("sink_outcomes", T.StringType()),
    T.StructField("step_ms", T.StringType()),
    T.StructField("attempt", T.LongType()),
])

RELEASED_SCHEMA = T.StructType([T.StructField("record_id", T.LongType())])

ATTEMPT_SCHEMA = T.StructType([T.StructField("sink", T.StringType()), T.StructField("outcome", T.StringType())])

SCHEMAS = {
    "registry": REGISTRY_SCHEMA,
    "audit": AUDIT_SCHEMA,
    "public": PUBLIC_LOG_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "released": RELEASED_SCHEMA,
    "metrics": METRICS_SCHEMA,
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


@dataclass(frozen=True)
class Stores:
    """The stores of one ingest deployment, under ``root`` (and ``public_root``)."""

    root: str
    public_root: str | None = None

    def path(self, store: str) -> str:
        if store == "public" and self.public_root:
            return self.public_root.rstrip("/")
        return f"{self.root.rstrip('/')}/{store}"

    def init(self, spark: SparkSession) -> None:
        """Create every store that is absent, empty, with its declared schema.

        Each gets an empty seed folder (``batch_id=-1``); existing stores are
        left untouched, so calling this again changes nothing.
        """
        from concurrent.futures import ThreadPoolExecutor

        def create(store: str) -> None:
            (spark.createDataFrame([], SCHEMAS[store]).coalesce(1).write.mode("ignore")
             .parquet(self.batch_path(store, SEED_BATCH)))

        absent = [store for store in SCHEMAS if not self.stored_batches(spark, store)]
        if absent:
            with ThreadPoolExecutor(max_workers=len(absent)) as pool:
                list(pool.map(create, absent))

    def batch_path(self, store: str, batch_id: int) -> str:
        return f"{self.path(store)}/batch_id={batch_id}"

    def has_batch(self, spark: SparkSession, store: str, batch_id: int) -> bool:
        return path_exists(spark, f"{self.batch_path(store, batch_id)}/_SUCCESS")

    def write_batch(self, df: DataFrame, store: str, batch_id: int) -> None:
        """Overwrite one batch's subfolder; rewriting the same batch is idempotent."""
        df.write.mode("overwrite").parquet(self.batch_path(store, batch_id))

    def stored_batches(self, spark: SparkSession, store: str) -> list[int]:
        out = []
        for name in list_subdirs(spark, self.path(store)):
            if name.startswith("batch_id="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read_batches(self, spark: SparkSession, store: str, batches: list[int]) -> DataFrame:
        """Some written batches of a store, by their IDs."""
        if not batches:
            return spark.createDataFrame([], SCHEMAS[store])
        return spark.read.schema(SCHEMAS[store]).parquet(*[self.batch_path(store, b) for b in batches])

    def attempts(self, spark: SparkSession, batch_id: int) -> int:
        """How many attempts at a batch were recorded apart from its metrics row."""
        return len(list_subdirs(spark, f"{self.path('attempts')}/batch_id={batch_id}"))

    def record_attempt(self, spark: SparkSession, batch_id: int, attempt: int, outcomes: dict[str, str]) -> None:
        """Keep the outcome of each sink in one attempt; nothing overwrites it later."""
        rows = spark.createDataFrame(list(outcomes.items()), ATTEMPT_SCHEMA)
        rows.coalesce(1).write.parquet(f"{self.path('attempts')}/batch_id={batch_id}/attempt={attempt}")

    def read_attempts(self, spark: SparkSession) -> DataFrame:
        """Recorded attempts: ``batch_id``, ``attempt``, ``sink`` and ``outcome``."""
        columns = [F.col("batch_id").cast("long"), F.col("attempt").cast("long"), "sink", "outcome"]
        if not list_subdirs(spark, self.path("attempts")):
            return spark.createDataFrame([], "batch_id long, attempt long, sink string, outcome string")
        return spark.read.schema(T.StructType([*ATTEMPT_SCHEMA.fields, T.StructField("batch_id", T.LongType()),
                                               T.StructField("attempt", T.LongType())])).parquet(self.path("attempts")).select(*columns)

    def base_path(self, store: str, upto_batch: int) -> str:
        return f"{self.path(store)}_base/upto={upto_batch}"

    def latest_base(self, spark: SparkSession, store: str) -> int | None:
        """The newest complete consolidated base of a store, by its last batch."""
        root = f"{self.path(store)}_base"
        done = [int(n.split("=", 1)[1]) for n in list_subdirs(spark, root)
                if n.startswith("upto=") and path_exists(spark, f"{root}/{n}/_SUCCESS")]
        return max(done, default=None)

    def read_all(self, spark: SparkSession, store: str, without: int | None = None) -> DataFrame:
        """Every written batch of a store but ``without``, with its ``batch_id`` column.

        If the store was consolidated, the newest base stands in for the
        batches it covers and only later batch folders are listed and read.
        """
        schema = T.StructType(SCHEMAS[store].fields + [T.StructField("batch_id", T.LongType())])
        base = self.latest_base(spark, store)
        batches = [b for b in self.stored_batches(spark, store) if b != without and (base is None or b > base)]
        parts = []
        if base is not None:
            parts.append(spark.read.schema(schema).parquet(self.base_path(store, base)))
        if batches:
            paths = [self.batch_path(store, b) for b in batches]
            parts.append(spark.read.schema(SCHEMAS[store]).option("basePath", self.path(store))
                         .parquet(*paths).withColumn("batch_id", F.col("batch_id").cast("long")))
        if not parts:
            return spark.createDataFrame([], schema)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def consolidate(self, spark: SparkSession, store: str, upto_batch: int,
                    target_file_rows: int = 5_000_000) -> None:
        """Rewrite every committed batch up to ``upto_batch`` as one base version.

        Readers then list and read the base plus later batches only, instead of
        one folder per micro-batch since the store began.  The batch folders
        stay where they are; nothing is deleted.
        """
        rows = self.read_committed(spark, store).where(F.col("batch_id") <= upto_batch)
        count = rows.count()
        files = max(1, -(-count // target_file_rows))
        rows.repartition(files).write.mode("overwrite").parquet(self.base_path(store, upto_batch))

    def committed_batches(self, spark: SparkSession) -> DataFrame:
        """Batch IDs that finished: the seed plus every batch with a metrics row."""
        metrics = self.read_all(spark, "metrics").select("batch_id")
        seed = spark.createDataFrame([(SEED_BATCH,)], "batch_id long")
        return metrics.unionByName(seed).distinct()

    def read_committed(self, spark: SparkSession, store: str) -> DataFrame:
        """A store as readers outside the job see it: committed batches only.

        The batch list is one row per batch, so the semi-join broadcasts a
        table bounded by the number of batches, not by the data.
        """
        rows = self.read_all(spark, store)
        return rows.join(F.broadcast(self.committed_batches(spark)), "batch_id", "left_semi")


def publish_version(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write a whole table as a new version under ``root`` and return it as readers see it.

    Each version is a complete folder ``version=K``; readers take the newest
    folder that has its ``_SUCCESS`` marker, which Spark writes only after every
    file of the version is in place.  So a reader sees the old or the new
    table, never a mix, and an interrupted write is simply ignored.
    """
    versions = [int(n.split("=", 1)[1]) for n in list_subdirs(spark, root) if n.startswith("version=")]
    target = f"{root.rstrip('/')}/version={max(versions, default=-1) + 1}"
    df.write.mode("errorifexists").parquet(target)
    return read_latest_version(spark, root)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version under ``root``."""
    newest = latest_version(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={newest}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


class StoreVersion:
    """Several tables that change together: written one by one, then published at once.

    The tables lie in one new folder ``version=K`` under ``root``.  Readers
    take the newest published version, so they see all tables before a change
    or all after it.  A version whose writer stopped is ignored.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        versions = [int(n.split("=", 1)[1]) for n in list_subdirs(spark, root) if n.startswith("version=")]
        self.spark, self.path = spark, f"{root.rstrip('/')}/version={max(versions, default=-1) + 1}"

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Store a table in this version and return it as stored."""
        table.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.path}/{name}")

    def publish(self) -> None:
        fs, marker = _hadoop_fs(self.spark, f"{self.path}/_SUCCESS")
        fs.create(marker, False).close()


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest complete version under ``root``."""
    return max((int(n.split("=", 1)[1]) for n in list_subdirs(spark, root)
                if n.startswith("version=") and path_exists(spark, f"{root.rstrip('/')}/{n}/_SUCCESS")), default=None)


def path_is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
