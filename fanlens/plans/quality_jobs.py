"""Validation reports of the order log, the primary spend report and the interest-tag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanlens.operators import quality as Q
from fanlens.sources.tables import read_table


def order_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily order file: lines, repeated lines, missing exposures, late and re-sent orders."""
    return Q.order_log_quality(read_table(spark, data_dir, "boost_orders"))


def spend_report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spend-report partition: missing payer or amount, bad days, late, repeated, negative."""
    return Q.spend_report_validation(read_table(spark, data_dir, "spend_report"))


def tag_entry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag snapshot: empty lists, malformed entries and tags repeated within a list."""
    return Q.tag_entry_quality(read_table(spark, data_dir, "user_tags"))


def account_concentration(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """How much of each big table the largest accounts hold: order-log rows per buyer, spend
    rows per payer, follower edges per followed account and inquiries per user. Sizes salting,
    skew thresholds and broadcast limits before the nightly jobs run."""
    from pyspark.sql import functions as F

    from fanlens.functions.columns import payer
    parts = [
        Q.key_concentration(read_table(spark, data_dir, "boost_orders"), F.col("uid"), "boost_orders.uid", top),
        Q.key_concentration(read_table(spark, data_dir, "spend_report"), payer(), "spend_report.payer", top),
        Q.key_concentration(read_table(spark, data_dir, "follows"), F.col("atten_uid"), "follows.atten_uid", top),
        Q.key_concentration(read_table(spark, data_dir, "inquiries"), F.col("uid"), "inquiries.uid", top),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag snapshot: how many of the valid entries use a tag of the vocabulary, how many tags are
    not in it and how many of its tags nobody holds, to notice when the vocabulary needs an update."""
    return Q.tag_list_coverage(read_table(spark, data_dir, "user_tags"), read_table(spark, data_dir, "tag_list"))
