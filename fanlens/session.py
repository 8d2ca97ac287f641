"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join splitting, runtime
# broadcast decisions), UTC session time, no web UI, single-threaded BLAS in Python workers.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Jobs that run side by side share the cluster instead of queueing.
    "spark.scheduler.mode": "FAIR",
    # Streaming state (seen order lines, seen edges) on local disk with RocksDB, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One BLAS thread per Python worker: Spark already runs one task per core, and the NumPy
    # cells of the blocked jobs would otherwise oversubscribe every core.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(app_name: str = "fanlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; ``master`` is left to the launcher
    unless given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured (it has to be shared storage). Only a local
    session without the setting gets a fresh private folder, as in tests."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fanlens jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fanlens-ckpt-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep their written tables by default: the parent of
    Spark's per-application checkpoint folder."""
    ckpt = ensure_checkpoint_dir(spark).rstrip("/")
    return ckpt.rsplit("/", 1)[0]


def source_key(data_dir: str) -> str:
    """A short, readable folder name identifying a source data folder."""
    import hashlib
    import re

    tail = "_".join(data_dir.rstrip("/").split("/")[-2:])
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", tail).strip("_")[-40:]
    return f"{slug}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:8]}"


# Version of the on-disk layout of job folders; a new layout starts from empty folders instead
# of reading tables written in an older format.
LAYOUT = "layout4"


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """Folder a job writes into: ``out_dir`` when given, else
    ``<shared root>/fanlens/<layout>/<job>/<source>``. Keying the default by the source folder
    keeps the state of stateful jobs (merged labels, merged order state, models) apart per input."""
    if out_dir:
        return out_dir.rstrip("/")
    base = f"{shared_root(spark)}/fanlens/{LAYOUT}/{job}"
    return f"{base}/{source_key(data_dir)}" if data_dir else base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's intermediate tables (never shared between runs)."""
    return f"{shared_root(spark)}/fanlens/_runs/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back, for plans that read it several times. A lost
    executor costs tasks of the write or of the read, not the whole lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the Parquet table at ``path`` and return it read back. A table already there is moved
    aside (see :func:`fanlens.sources.outputs.replace_folder`)."""
    from fanlens.sources.outputs import replace_folder

    return df.sparkSession.read.parquet(replace_folder(df.sparkSession, path, df.write.parquet))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access (local sessions only)."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
