"""Repeat business: weekly retention and next month's buyers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.functions.columns import local_date_of_epoch
from fanlens.operators import repeat
from fanlens.operators.rfm import price_orders
from fanlens.session import ensure_checkpoint_dir, job_dir, save_table, written
from fanlens.sources.outputs import replace_folder
from fanlens.sources.tables import read_table


def buyer_retention(spark: SparkSession, data_dir: str, until: str = "2026-01-31", utc_offset_hours: float = 8.0) -> DataFrame:
    """For each week's new buyers the share who order again in every later week. Orders count in the week of
    their own time, whenever they were filed."""
    days = read_table(spark, data_dir, "boost_orders").select("uid", local_date_of_epoch("ts", utc_offset_hours).alias("order_date"))
    return repeat.cohort_retention(days, _dt.date.fromisoformat(until))


def next_month_buyers(spark: SparkSession, data_dir: str, month: str = "2026-01", out_dir: str | None = None) -> DataFrame:
    """Every earlier buyer's chance of an order in ``month``, by a model fitted on the month before, and whether
    they did order. Saves the model, and a report of how well it and plain order counts rank the buyers (area
    under the ROC curve)."""
    ensure_checkpoint_dir(spark)
    day = _dt.date.fromisoformat(f"{month}-01")
    before = (day - _dt.timedelta(days=1)).replace(day=1)
    last = (day + _dt.timedelta(days=31)).replace(day=1) - _dt.timedelta(days=1)
    root = job_dir(spark, "next_month_buyers", out_dir, data_dir)
    orders = written(price_orders(read_table(spark, data_dir, "boost_orders")), "priced_orders")
    known = repeat.with_outcome(repeat.buyers_before(orders, before), orders, before, day - _dt.timedelta(days=1))
    model = repeat.fit_repeat_model(known)
    replace_folder(spark, f"{root}/model", model.write().save)
    scored = save_table(repeat.with_outcome(repeat.chances(model, repeat.buyers_before(orders, day)), orders, day, last), f"{root}/scored")
    ranks = [(name, repeat.area_under_curve(scored, column)) for name, column in (("model", "probability"), ("order count", "orders"))]
    save_table(spark.createDataFrame(ranks, "ranked_by string, area_under_curve double"), f"{root}/report")
    return scored.select("uid", "probability", F.col("bought"))
