"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is written for.  Adaptive execution
# re-plans joins from measured sizes (it turns a join into a broadcast only when
# the built side is measured below the threshold), splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Envelope items may repeat a key.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams remember every key they have seen; this store keeps them on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must persist state or cut lineage write below it, never to a
    machine-local folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


@contextmanager
def intermediate_tables(spark: SparkSession, out_dir: str) -> Iterator[None]:
    """Where ``spark.checkpoint.dir`` is not set, keep intermediate tables in a new folder below ``out_dir`` for the time being.

    All executors reach the output folder.  The new folder is removed at the end.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        yield
        return
    # Spark makes a folder with a random name below the given one.
    context.setCheckpointDir(out_dir)
    try:
        yield
    finally:
        _remove(spark, context.getCheckpointDir())


def _remove(spark: SparkSession, made: str) -> None:
    """Remove a folder that this run has made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Folders that ``stage`` has made in this thread since ``passing_tables`` began.
_staged = threading.local()


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stage`` writes meanwhile: for jobs that run again and again, like a stream's micro-batches."""
    outer, _staged.folders = getattr(_staged, "folders", None), []
    try:
        yield
    finally:
        for folder in _staged.folders:
            _remove(spark, folder)
        _staged.folders = outer


class Versions:
    """A table of which each micro-batch of a stream writes a new version, in a folder named by its id.

    A micro-batch, also a replayed one, reads the version before its own.  Older
    ones that this run has written are removed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, []

    def latest(self, before: int | None = None) -> str | None:
        """Path of the newest complete version (of those before a micro-batch)."""
        ids = [int(name.removeprefix("batch_id=")) for name in complete_tables(self.spark, self.folder)]
        ids = [i for i in ids if before is None or i < before]
        return f"{self.folder}/batch_id={max(ids)}" if ids else None

    def write(self, table: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/batch_id={batch_id}"
        table.write.mode("overwrite").parquet(path)
        self.written.append(path)
        while len(self.written) > 2:
            _remove(self.spark, self.written.pop(0))


def new_work_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``, below ``base`` or the shared folder."""
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str, base: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh work folder and read it back.

    A job that reads one derived table in several branches (a ranking counts
    rows and then numbers them; candidates join distinct demands back to the
    tasks) would otherwise recompute it, scan and shuffle included, once per
    branch.  The written table also cuts the lineage, so a lost executor
    re-reads it instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name, base)
    if getattr(_staged, "folders", None) is not None:
        _staged.folders.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables directly below ``folder`` that were written to the end."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = path_of(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(path) if files.exists(path_of(s.getPath(), "_SUCCESS")))


def stage_once(df: DataFrame, name: str, base: str) -> DataFrame:
    """Like ``stage``, but a job that starts again with the same ``base`` reads what its first start wrote."""
    spark = df.sparkSession
    written = complete_tables(spark, f"{base}/{name}")
    return spark.read.parquet(f"{base}/{name}/{written[0]}") if written else stage(df, "table", f"{base}/{name}")
