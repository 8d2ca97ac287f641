"""The raw tables of the product, read from a folder of Parquet files (one per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_partitions(df: DataFrame, column: str = "dt", since: str | None = None,
                    until: str | None = None, equals: str | None = None) -> DataFrame:
    """Keep partitions with ``column >= since``, ``<= until`` or ``== equals``.

    The comparison is against a string literal of the column's type, so a partitioned table is
    pruned and a Parquet scan gets a pushed filter."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col(column) >= F.lit(since))
    if until is not None:
        cond = cond & (F.col(column) <= F.lit(until))
    if equals is not None:
        cond = cond & (F.col(column) == F.lit(equals))
    return df.where(cond)


def id_list(account_lists: DataFrame, list_name: str, dt: str | None = None) -> DataFrame:
    """Distinct ``uid`` of one named account list (a set: repeated rows never repeat ids)."""
    df = account_lists.where(F.col("list_name") == list_name)
    if dt is not None:
        df = df.where(F.col("dt") == dt)
    return df.select("uid").distinct()
