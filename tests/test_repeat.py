"""The chance of another order: what it may depend on, and how well it ranks buyers."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fanlens.operators.repeat import area_under_curve
from fanlens.plans.repeat_jobs import next_month_buyers


def test_area_under_curve_equals_all_pairs(spark):
    rows = [(float(i * 7 % 5), i % 3 == 0) for i in range(40)]
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    df = spark.createDataFrame(rows, "score double, bought boolean")
    assert area_under_curve(df, "score") == pytest.approx(sum(pairs) / len(pairs))
    assert area_under_curve(df.where("bought"), "score") is None


def test_later_orders_change_no_probability_and_ranks_are_good(spark, data_root, tmp_path):
    """Also on a copy of the order log without the orders of the month that is predicted."""
    log = spark.read.parquet(f"{data_root}/sf0.01/boost_orders.parquet")
    os.makedirs(f"{tmp_path}/early")
    log.where(F.col("ts") < 1767196800).write.parquet(f"{tmp_path}/early/boost_orders.parquet")
    full = next_month_buyers(spark, f"{data_root}/sf0.01", out_dir=f"{tmp_path}/full")
    early = next_month_buyers(spark, f"{tmp_path}/early", out_dir=f"{tmp_path}/out")
    got, without = ({r.uid: r for r in df.collect()} for df in (full, early))
    assert len(got) == full.count() and got.keys() == without.keys()
    assert all(abs(r.probability - without[u].probability) < 1e-6 and 0 <= r.probability <= 1 for u, r in got.items())
    assert any(r.bought for r in got.values()) and not any(r.bought for r in without.values())
    report = dict(map(tuple, spark.read.parquet(f"{tmp_path}/full/report").collect()))
    assert report["model"] >= report["order count"] - 0.05
    assert PipelineModel.load(f"{tmp_path}/full/model").stages
