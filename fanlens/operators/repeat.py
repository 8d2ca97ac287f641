"""Who orders again: retention by weekly cohorts, and the chance of an order in the coming month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What describes a buyer on a day, from the orders before it.
FEATURES = ["recency", "orders", "money", "recent_orders", "active_days", "span"]


def cohort_retention(days: DataFrame, until: _dt.date) -> DataFrame:
    """``cohort, week_number, buyers, active, rate`` from ``uid, order_date``: of the buyers whose first order fell
    into the week that starts on Monday ``cohort``, those who ordered in each later week, without gaps up to the
    week of ``until``. Later orders and rows without user or day are left out; repeated rows change nothing."""
    week = F.date_trunc("week", "order_date").cast("date")
    weeks = days.where(F.col("order_date") <= F.lit(until)).select("uid", week.alias("week")).dropna().distinct()
    first = F.min("week").over(Window.partitionBy("uid"))
    active = (weeks.withColumn("cohort", first).groupBy("cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active")))
    last = (F.datediff(F.lit(until - _dt.timedelta(days=until.weekday())), "cohort") / 7).cast("int")
    grid = active.where("week_number = 0").select("cohort", F.col("active").alias("buyers"), F.explode(F.sequence(F.lit(0), last)).alias("week_number"))
    found = grid.join(active, ["cohort", "week_number"], "left").withColumn("active", F.coalesce("active", F.lit(0).cast("bigint")))
    return found.select("cohort", "week_number", "buyers", "active", (F.col("active") / F.col("buyers")).alias("rate"))


def buyers_before(orders: DataFrame, day: _dt.date) -> DataFrame:
    """``uid`` and FEATURES of every user with an order (``uid, amount, order_date``) before ``day``."""
    age = F.datediff(F.lit(day), "order_date")
    return (orders.where((F.col("order_date") < F.lit(day)) & F.col("uid").isNotNull()).groupBy("uid")
            .agg(F.min(age).cast("double").alias("recency"), F.count(F.lit(1)).cast("double").alias("orders"), F.sum("amount").alias("money"),
                 F.count_if(age <= 30).cast("double").alias("recent_orders"), F.count_distinct("order_date").cast("double").alias("active_days"),
                 (F.max(age) - F.min(age)).cast("double").alias("span")))


def with_outcome(buyers: DataFrame, orders: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """``buyers`` and ``bought``: whether the user has an order from ``first`` to ``last``."""
    later = orders.where(F.col("order_date").between(F.lit(first), F.lit(last))).select("uid", F.lit(True).alias("bought")).distinct()
    return buyers.join(later, "uid", "left").withColumn("bought", F.coalesce("bought", F.lit(False)))


def fit_repeat_model(known: DataFrame):
    """A logistic regression of ``bought`` on the logarithms of FEATURES, as one pipeline that takes and returns
    rows of :func:`buyers_before`."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import SQLTransformer, VectorAssembler

    logs = ", ".join(f"ln(1 + greatest({c}, 0)) AS log_{c}" for c in FEATURES)
    stages = [SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
              VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="features"),
              LogisticRegression(labelCol="outcome", regParam=0.001, probabilityCol="chances", predictionCol="likely")]
    return Pipeline(stages=stages).fit(known.withColumn("outcome", F.col("bought").cast("double")))


def chances(model, buyers: DataFrame) -> DataFrame:
    """``buyers`` with the ``probability`` of an order in the coming month."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(buyers).withColumn("probability", F.get(vector_to_array("chances"), F.lit(1))).select(*buyers.columns, "probability")


def area_under_curve(rows: DataFrame, score: str) -> float | None:
    """Chance that a buyer who ordered ranks above one who didn't, ties counting half; NULL if all or none did."""
    levels = rows.groupBy(score).agg(F.count_if("bought").alias("yes"), F.count_if(~F.col("bought")).alias("no"))
    # Scores are ranked by range partitions: each adds the rows below it to what it counts itself.
    parts = levels.repartitionByRange(F.col(score)).withColumn("part", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("part").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.withColumn("below", F.coalesce(F.sum("no").over(own), F.lit(0))).groupBy("part").agg(
        F.sum("yes"), F.sum("no"), F.sum(F.col("yes") * (F.col("below") + F.col("no") / 2))).orderBy("part").collect()
    won = below = yes = 0
    for _, part_yes, part_no, part_won in sums:
        won, below, yes = won + part_won + part_yes * below, below + part_no, yes + part_yes
    return won / (yes * below) if yes and below else None
