"""Written folders: outputs that replace each other, and tables kept current partition by partition.

An output (:func:`replace_folder`) is an ordinary folder that any reader can open. It is written
elsewhere and then takes its place; what was there before is moved to ``_replaced`` beside it, so
nothing is deleted and a write that fails leaves the old output alone.

A table kept current (labels by day, order state, streaming results) is plain Parquet, partitioned by what each
run adds. A repeated run replaces its own partition (:func:`write_partitions`), and readers combine the
partitions with an ordinary aggregate."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _attempt() -> str:
    return f"{time.time_ns():020d}"


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then put it at ``path``. Returns ``path``."""
    path = path.rstrip("/")
    parent, name = path.rsplit("/", 1)
    staged = f"{parent}/_staged/{name}-{_attempt()}"
    write(staged)
    if path_exists(spark, path):
        _move(spark, path, f"{parent}/_replaced/{name}-{_attempt()}")
    _move(spark, staged, path)
    return path


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(_fs(spark, source)[1], to):
        raise OSError(f"cannot move {source} to {target}")


def write_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for; the others stay. A partition
    gets as many files as its size needs."""
    (df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def read_partitions(spark: SparkSession, path: str, schema: str, by: str) -> DataFrame:
    """The table at ``path``, which need not exist yet. ``schema`` includes the partition column ``by``."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(by).parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_text_file(spark: SparkSession, path: str, lines: list[str]) -> str:
    """Write a handful of lines (a report, a model description) as a one-file text folder."""
    return replace_folder(spark, path, spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text)
