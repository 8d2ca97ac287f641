"""Column profiles, global min/max scaling and exact order statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanlens.session import ensure_checkpoint_dir


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` usable as a column elsewhere (a scalar subquery: computed
    once, no join and no cross product)."""
    return df.select(expr).scalar()


def minmax_scale(df: DataFrame, column: str, upper: float = 5.0, out: str | None = None) -> DataFrame:
    """``upper * (x - min) / (max - min)`` over the rows of ``df``; 0 when max = min."""
    lo = scalar(df, F.min(column))
    hi = scalar(df, F.max(column))
    x = F.col(column).cast("double")
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise(F.lit(float(upper)) * (x - lo) / (hi - lo))
    return df.withColumn(out or f"{column}_scaled", scaled)


def piecewise_scale(df: DataFrame, column: str, knee: float, upper: float = 5.0,
                    monotonic: bool = False, out: str | None = None) -> DataFrame:
    """Two-piece scale: ``x <= t`` gives ``upper*(x-min)/(t-min)``; ``x > t`` gives
    ``upper-1 + (x-t)/(max-t)``. The scale drops from ``upper`` to just over ``upper-1`` past the
    knee; ``monotonic`` scales the lower piece to ``upper-1`` instead. A zero denominator gives 0."""
    lo = scalar(df, F.min(column))
    hi = scalar(df, F.max(column))
    x = F.col(column).cast("double")
    t = F.lit(float(knee))
    low_top = float(upper - 1) if monotonic else float(upper)
    lower = F.when(t == lo, F.lit(0.0)).otherwise(F.lit(low_top) * (x - lo) / (t - lo))
    higher = F.lit(float(upper - 1)) + F.when(hi == t, F.lit(0.0)).otherwise((x - t) / (hi - t))
    return df.withColumn(out or f"{column}_scaled", F.when(x <= t, lower).otherwise(higher))


def feature_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, count, mean, stddev, min, max`` per column from one aggregate pass (sample
    standard deviation; NULL when fewer than two values)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"),
                              F.col(f"{c}__mean").alias("mean"),
                              F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__stddev")).alias("stddev"),
                              F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                     for c in columns])
    return wide.select(F.inline(rows))


def order_statistics(df: DataFrame, column: str, positions: dict[str, object],
                     partitions: int | None = None) -> dict[str, object]:
    """Exact order statistics of one column; see :func:`order_statistics_many`."""
    out = order_statistics_many(df, {column: positions}, partitions)
    return {**out[column], "_n": out["_n"][column]}


def order_statistics_many(df: DataFrame, spec: dict[str, dict[str, object]],
                          partitions: int | None = None) -> dict:
    """Exact order statistics of several numeric columns in one pass: for each column and each
    ``name -> k`` the value at 0-based position ``k`` of the column's sorted non-null values
    (ties kept; ``k`` may be a callable of the column's count ``n``). Values are returned as
    doubles."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("group"), F.col(c).cast("double").alias("value"))
                                          for c in spec])))
    found = grouped_order_statistics(values, spec, partitions)
    return {**{c: {name: found[c].get(name) for name in spec[c]} for c in spec}, "_n": {c: found[c]["_n"] for c in spec}}


def grouped_order_statistics(values: DataFrame, spec: dict[str, dict[str, object]],
                             partitions: int | None = None) -> dict[str, dict[str, object]]:
    """The same for rows ``group, value``, with positions per group in ``spec`` (a few groups). Each group's
    result also has its count of values, ``_n``.

    Distributed: (group, value) counts are range-partitioned and checkpointed; per-partition
    totals (a few numbers per partition) give each range's offset; a running sum inside each
    partition finds the values at the wanted positions. No task ever holds more than one range
    and no value list reaches the driver."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (values.where(F.col("value").isNotNull()).groupBy("group", "value").count()
              .repartitionByRange(parts, "group", "value")
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("group", "_pid").agg(F.sum("count").alias("_t"))
    n = {r["group"]: r["n"] for r in totals.groupBy("group").agg(F.sum("_t").alias("n")).collect()}
    result = {g: {"_n": n.get(g, 0)} for g in spec}
    wanted = [(g, name, int(k(n.get(g, 0)) if callable(k) else k)) for g in spec for name, k in spec[g].items()]
    # One row per range and group: the values in all ranges before it.
    before = Window.partitionBy("group").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("group", "_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_pid", "group").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_before") + F.col("_within")
    hits = (ranged.withColumn("_within", F.sum("count").over(within)).join(F.broadcast(offsets), ["group", "_pid"])
            .join(F.broadcast(spark.createDataFrame(wanted, "group string, name string, k bigint")), "group")
            .where((F.col("k") < end) & (F.col("k") >= end - F.col("count"))))
    for r in hits.select("group", "name", "value").collect():
        result[r["group"]][r["name"]] = r["value"]
    return result


def sorted_index(df: DataFrame, column: str, out: str = "index", partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``column`` 0..n-1 in ascending (binary, i.e. code-point)
    order without funnelling them through one task: values are range-partitioned and
    checkpointed, each partition numbers its own range, and per-partition counts (one number
    per partition) give the offsets."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.select(column).where(F.col(column).isNotNull()).distinct()
              .repartitionByRange(parts, column)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    # One row per range: the values in all ranges before it.
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_pid").orderBy(column)) - 1
    return (ranged.withColumn("_within", within).join(F.broadcast(offsets), "_pid")
            .select(column, (F.col("_within") + F.col("_before")).cast("bigint").alias(out)))
