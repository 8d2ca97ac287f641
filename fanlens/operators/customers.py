"""What the feeds know about customers: their orders against their bills, their interests by segment, and
one row per customer over all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanlens.functions.columns import compact_day, file_day, local_date_of_epoch
from fanlens.operators.rfm import ORDER_LINE_COLUMNS


def billing_lines(boost_orders: DataFrame, fans_report: DataFrame, cpm: float = 21.0) -> DataFrame:
    """``side, uid, day, amount, dropped``: follower-promotion orders (side ``order``; copies of a line count once,
    in whatever file) and the spend booked for them (side ``booking``; every row counts). ``dropped`` says
    why a line can't be reconciled (``user``, ``amount`` or ``day``, the first that is missing) and is NULL for the others."""
    orders = (boost_orders.where(F.col("file_name").endswith("_fans")).dropDuplicates(ORDER_LINE_COLUMNS)
              .select(F.lit("order").alias("side"), "uid", local_date_of_epoch("ts").alias("day"), (F.col("exposures") / 1000 * cpm).alias("amount")))
    bookings = fans_report.select(F.lit("booking").alias("side"), F.col("cust_uid").alias("uid"), compact_day("post_date").alias("day"),
                                  F.col("consume").alias("amount"))
    reason = F.when(F.col("uid").isNull(), "user").when(F.col("amount").isNull(), "amount").when(F.col("day").isNull(), "day")
    return orders.unionByName(bookings).withColumn("dropped", reason)


def billing_totals(lines: DataFrame, *by) -> DataFrame:
    """``orders, ordered, bookings, booked`` (numbers and sums of both sides) of the lines kept, per ``by``."""
    order, booking = F.col("side") == "order", F.col("side") == "booking"
    return lines.where("dropped is null").groupBy(*by).agg(
        F.count_if(order).alias("orders"), F.sum(F.when(order, F.col("amount"))).alias("ordered"),
        F.count_if(booking).alias("bookings"), F.sum(F.when(booking, F.col("amount"))).alias("booked"))


def segment_interests(labels: DataFrame, entries: DataFrame) -> DataFrame:
    """``segment, tag, users, segment_users, share, lift`` from ``uid, segment`` (one row per user) and tag
    entries ``uid, tag``. Only users on both sides count. ``lift`` is the share of the segment's users who hold the
    tag, over the share of all users who do."""
    held = entries.select("uid", "tag").distinct().join(labels.select("uid", "segment"), "uid")
    users = held.groupBy("segment", "tag").agg(F.count(F.lit(1)).alias("users"))
    sizes = labels.join(entries.select("uid"), "uid", "left_semi").groupBy("segment").agg(F.count(F.lit(1)).alias("segment_users"))
    # A window over the segments (a handful of rows) gives the number of all users to each.
    sizes = sizes.withColumn("all_users", F.sum("segment_users").over(Window.partitionBy(F.lit(0))))
    share = F.col("users") / F.col("segment_users")
    holders = F.sum("users").over(Window.partitionBy("tag"))
    return users.join(sizes, "segment").select("segment", "tag", "users", "segment_users", share.alias("share"),
                                               (share * F.col("all_users") / holders).alias("lift"))


def order_history(boost_orders: DataFrame) -> DataFrame:
    """``uid, orders, exposures, last_order``. Copies of an order line count once."""
    return (boost_orders.dropDuplicates(ORDER_LINE_COLUMNS).groupBy("uid")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("exposures").cast("bigint").alias("exposures"),
                 F.max(local_date_of_epoch("ts")).alias("last_order")))


def inquiry_history(inquiries: DataFrame) -> DataFrame:
    """``uid, inquiry_days, last_inquiry`` by file day; a file without a valid day adds none."""
    return (inquiries.select("uid", file_day("file_name").alias("day")).distinct().groupBy("uid")
            .agg(F.count("day").alias("inquiry_days"), F.max("day").alias("last_inquiry")))


def main_interests(entries: DataFrame) -> DataFrame:
    """``uid, top_tag``: the tag with the highest score sum, ties by code-point order."""
    sums = entries.groupBy("uid", "tag").agg(F.sum("score").cast("double").alias("rating"))
    return sums.groupBy("uid").agg(F.min_by("tag", F.struct(-F.col("rating"), "tag")).alias("top_tag"))


def overview(labels: DataFrame, orders: DataFrame, inquiries: DataFrame, followers: DataFrame, interests: DataFrame) -> DataFrame:
    """One row per ``uid`` of ``labels``, ``orders`` or ``inquiries``; ``followers`` and ``interests`` add to these.
    Numbers that no feed gives are 0, other columns NULL."""
    return (labels.select("uid", "segment", "lifecycle").join(orders, "uid", "full_outer").join(inquiries, "uid", "full_outer")
            .where("uid is not null").join(followers, "uid", "left").join(interests, "uid", "left")
            .na.fill(0, ["orders", "exposures", "inquiry_days", "followers"])
            .select("uid", "segment", "lifecycle", "orders", "exposures", "last_order", "inquiry_days", "last_inquiry", "followers", "top_tag"))
