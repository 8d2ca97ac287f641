"""Jobs for account managers and campaign planners: customer overview, billing check, segment interests,
and the influencers and promotions that bring people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.functions.columns import local_date_of_epoch
from fanlens.operators import audience as A
from fanlens.operators import customers as C
from fanlens.operators import network
from fanlens.operators.rfm import ORDER_LINE_COLUMNS
from fanlens.plans.rfm_jobs import current_user_labels, rule_segment_labels
from fanlens.session import job_dir, save_table, written
from fanlens.sources.tables import id_list, read_table

FOLLOW_SNAPSHOT = "20260131"


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.explode_tags(A.snapshot_tags(read_table(spark, data_dir, "user_tags")))


def customer_overview(spark: SparkSession, data_dir: str, follow_dt: str = FOLLOW_SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """One row per customer with what every feed knows about them: segment, orders, inquiries, followers and
    main interest. Written as the table that account managers work from."""
    labels = current_user_labels(spark, data_dir, out_dir=f"{out_dir}/labels" if out_dir else None)
    followers = A.follower_counts(read_table(spark, data_dir, "follows"), follow_dt).select(F.col("account").alias("uid"), "followers")
    table = C.overview(labels, C.order_history(read_table(spark, data_dir, "boost_orders")), C.inquiry_history(read_table(spark, data_dir, "inquiries")),
                       followers, C.main_interests(_entries(spark, data_dir)))
    return save_table(table, f"{job_dir(spark, 'customer_overview', out_dir, data_dir)}/table")


def order_billing_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follower-promotion orders beside the spend booked for them, per customer and day. Also writes the number of
    lines dropped by side and reason, and monthly totals of both sides."""
    root = job_dir(spark, "order_billing_check", out_dir, data_dir)
    lines = written(C.billing_lines(read_table(spark, data_dir, "boost_orders"), read_table(spark, data_dir, "fans_report")), "billing_lines")
    save_table(lines.where("dropped is not null").groupBy("side", "dropped").agg(F.count(F.lit(1)).alias("lines")), f"{root}/dropped")
    save_table(C.billing_totals(lines, F.trunc("day", "month").alias("month")), f"{root}/months")
    return save_table(C.billing_totals(lines, "uid", "day"), f"{root}/days")


def segment_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which interests set each customer segment apart from the other customers."""
    return C.segment_interests(written(rule_segment_labels(spark, data_dir), "labels"), written(_entries(spark, data_dir), "tag_entries"))


def promotion_follower_gain(spark: SparkSession, data_dir: str, old: str = "20251231", new: str = FOLLOW_SNAPSHOT,
                            out_dir: str | None = None) -> DataFrame:
    """Followers that each account gained and lost between two snapshots, beside the exposures to non-followers
    that it bought in the days between. Also writes the average gain of accounts with and without exposures."""
    root = job_dir(spark, "promotion_follower_gain", out_dir, data_dir)
    day = F.date_format(local_date_of_epoch("ts"), "yyyyMMdd")
    bought = (read_table(spark, data_dir, "boost_orders").where(F.col("file_name").endswith("_nonfans") & (day > old) & (day <= new))
              .dropDuplicates(ORDER_LINE_COLUMNS).groupBy(F.col("uid").alias("account")).agg(F.sum("exposures").cast("bigint").alias("exposures")))
    gain = save_table(network.follower_changes(read_table(spark, data_dir, "follows"), old, new).join(bought, "account", "left")
                      .na.fill(0, ["exposures"]), f"{root}/table")
    save_table(gain.groupBy((F.col("exposures") > 0).alias("promoted")).agg(
        F.count(F.lit(1)).alias("accounts"), F.avg("gained").alias("gained"), F.avg(F.col("gained") - F.col("lost")).alias("net_gain")), f"{root}/report")
    return gain


def influencer_lineup(spark: SparkSession, data_dir: str, k: int = 50, follow_dt: str = FOLLOW_SNAPSHOT) -> DataFrame:
    """Up to ``k`` influencers who together reach the most people, in the order in which they add to the reach."""
    return network.lineup(A.follower_edges(read_table(spark, data_dir, "follows"), follow_dt), id_list(read_table(spark, data_dir, "account_lists"), "kol"), k)


def influencer_authority(spark: SparkSession, data_dir: str, follow_dt: str = FOLLOW_SNAPSHOT) -> DataFrame:
    """Influencers weighed by who follows them: followers with an audience of their own count more."""
    scores = network.authority(A.follower_edges(read_table(spark, data_dir, "follows"), follow_dt))
    return (scores.join(id_list(read_table(spark, data_dir, "account_lists"), "kol"), "uid", "left_semi")
            .select(F.col("uid").alias("influencer"), "followers", "score"))
