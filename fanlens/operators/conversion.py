"""Conversion of price inquirers into buyers, by day and purchase-history cohort.

Days come from daily file names (``yyyyMMdd...``), kept apart from event times so late rows
stay visible. Every count is an exact distinct count from one grouped plan; the day x cohort
grid is a small generated table joined to the counts, so every cell is reported."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanlens.functions.columns import file_day, ratio_half_up


def _date(d):
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def order_rows(boost_orders: DataFrame) -> DataFrame:
    """``uid, day, fans``: one row per order-log row with its file day and whether it came from
    a follower-promotion (``_fans``) file."""
    return boost_orders.select("uid", file_day("file_name").alias("day"),
                               F.col("file_name").endswith("_fans").alias("fans"),
                               F.col("file_name").endswith("_nonfans").alias("nonfans"))


def history(boost_orders: DataFrame, before) -> DataFrame:
    """Order rows filed before the window start."""
    return order_rows(boost_orders).where(F.col("day") < F.lit(_date(before)))


def purchase_counts(hist: DataFrame) -> DataFrame:
    """``uid, purchases``: non-follower history rows per user (repeats counted)."""
    return hist.where("nonfans").groupBy("uid").agg(F.count(F.lit(1)).alias("purchases"))


def purchase_histogram(counts: DataFrame, limit: int = 10) -> DataFrame:
    """``purchases, users`` for the ``limit`` smallest purchase counts, ascending."""
    return (counts.groupBy("purchases").agg(F.count(F.lit(1)).alias("users"))
            .orderBy("purchases").limit(limit))


def inquirers(inquiries: DataFrame) -> DataFrame:
    return inquiries.select("uid").where(F.col("uid").isNotNull()).distinct()


def past_buyers(hist: DataFrame) -> DataFrame:
    """Distinct users with a follower-promotion order before the window."""
    return hist.where("fans").select("uid").distinct()


def prospects(inquiries: DataFrame, hist: DataFrame) -> DataFrame:
    """Inquirers who never bought a follower promotion before the window."""
    return inquirers(inquiries).join(past_buyers(hist), "uid", "left_anti")


def funnel_totals(inquiries: DataFrame, hist: DataFrame) -> DataFrame:
    """``buyers, inquirers, prospects`` from one shuffle: per-user flags, then counts."""
    flags = (past_buyers(hist).select("uid", F.lit(1).alias("b"), F.lit(0).alias("i"))
             .unionByName(inquiries.select("uid", F.lit(0).alias("b"), F.lit(1).alias("i"))
                          .where(F.col("uid").isNotNull())))
    per = flags.groupBy("uid").agg(F.max("b").alias("b"), F.max("i").alias("i"))
    return per.agg(F.count_if(F.col("b") == 1).alias("buyers"),
                   F.count_if(F.col("i") == 1).alias("inquirers"),
                   F.count_if((F.col("i") == 1) & (F.col("b") == 0)).alias("prospects"))


def cohorts(inquiries: DataFrame, hist: DataFrame, cap: int = 6) -> DataFrame:
    """``uid, cohort``: 0 for prospects, else the past purchase count capped at ``cap``. A
    prospect with non-follower purchases is in both cohorts."""
    zero = prospects(inquiries, hist).select("uid", F.lit(0).alias("cohort"))
    rest = purchase_counts(hist).select("uid", F.least(F.col("purchases"), F.lit(cap)).cast("int").alias("cohort"))
    return zero.unionByName(rest)


def day_grid(spark: SparkSession, start, days: int, cohort_ids: list[int]) -> DataFrame:
    """Every (day, cohort) cell of the report (days x cohorts rows)."""
    start = _date(start)
    cohorts_col = F.explode(F.array(*[F.lit(int(c)) for c in cohort_ids])).alias("cohort")
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"), cohorts_col)


def cohort_conversion(inquiries: DataFrame, boost_orders: DataFrame, start, days: int = 7,
                      cap: int = 6) -> DataFrame:
    """``day, cohort, buyers, inquirers, rate`` for every window day and cohort 0..cap.
    Cohort 0 buys through follower-promotion files, the others through non-follower files."""
    spark = inquiries.sparkSession
    start_d = _date(start)
    end_d = start_d + _dt.timedelta(days=days - 1)
    hist = history(boost_orders, start_d)
    members = cohorts(inquiries, hist, cap)
    in_window = (F.col("day") >= F.lit(start_d)) & (F.col("day") <= F.lit(end_d))
    asked = (inquiries.select("uid", file_day("file_name").alias("day")).where(in_window).distinct()
             .join(members, "uid")
             .groupBy("day", "cohort").agg(F.count(F.lit(1)).alias("inquirers")))
    # Distinct (user, day, file kind) first: a buyer with very many orders (an agency) shrinks to
    # a few rows before the join on uid, so the hot user never skews it.
    bought = (order_rows(boost_orders).where(in_window).distinct().join(members, "uid")
              .where(((F.col("cohort") == 0) & F.col("fans")) | ((F.col("cohort") > 0) & F.col("nonfans")))
              .groupBy("day", "cohort").agg(F.count_distinct("uid").alias("buyers")))
    grid = day_grid(spark, start_d, days, list(range(cap + 1)))
    out = grid.join(bought, ["day", "cohort"], "left").join(asked, ["day", "cohort"], "left")
    b = F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint")
    i = F.coalesce(F.col("inquirers"), F.lit(0)).cast("bigint")
    return out.select("day", F.col("cohort").cast("int"), b.alias("buyers"), i.alias("inquirers"),
                      ratio_half_up(b, i, 3).alias("rate"))


def new_user_conversion(inquiries: DataFrame, boost_orders: DataFrame, start, days: int = 7) -> DataFrame:
    """``day, buyers, inquirers, rate`` among prospects (cohort 0) for every window day."""
    return (cohort_conversion(inquiries, boost_orders, start, days).where(F.col("cohort") == 0)
            .select("day", "buyers", "inquirers", "rate"))


def inquiry_days(inquiries: DataFrame) -> DataFrame:
    """``uid, file_day, ask_date, late, source`` for rows whose file name starts with a valid
    day; ``late`` = filed after the day the inquiry happened."""
    df = inquiries.select("uid", file_day("file_name").alias("file_day"),
                          F.to_date("ask_time").alias("ask_date"), "source")
    return (df.where(F.col("file_day").isNotNull())
            .select("uid", "file_day", "ask_date", (F.col("file_day") > F.col("ask_date")).alias("late"), "source"))


def segment_conversion(inquiries: DataFrame, boost_orders: DataFrame, labels: DataFrame,
                       start, days: int = 7) -> DataFrame:
    """``lifecycle, inquirers, buyers, rate`` for the window's distinct inquirers by their
    current lifecycle (``none`` when unlabelled); a buyer has any order row in the window."""
    start_d = _date(start)
    end_d = start_d + _dt.timedelta(days=days - 1)
    in_window = (F.col("day") >= F.lit(start_d)) & (F.col("day") <= F.lit(end_d))
    asked = inquiries.select("uid", file_day("file_name").alias("day")).where(in_window).select("uid").distinct()
    bought = order_rows(boost_orders).where(in_window).select("uid").distinct().withColumn("bought", F.lit(1))
    per = (asked.join(bought, "uid", "left").join(labels.select("uid", "lifecycle"), "uid", "left")
           .select(F.coalesce("lifecycle", F.lit("none")).alias("lifecycle"),
                   F.coalesce("bought", F.lit(0)).alias("bought")))
    return (per.groupBy("lifecycle").agg(F.count(F.lit(1)).alias("inquirers"),
                                         F.sum("bought").cast("bigint").alias("buyers"))
            .select("lifecycle", "inquirers", "buyers",
                    (F.col("buyers") / F.col("inquirers")).alias("rate")))


def approx_daily_inquirers(inquiries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, inquirers, rows``: HyperLogLog++ estimate of distinct inquirers and exact row
    count per file day, in one pass."""
    df = inquiries.select("uid", file_day("file_name").alias("day")).where(F.col("day").isNotNull())
    return df.groupBy("day").agg(F.approx_count_distinct("uid", rsd).cast("bigint").alias("inquirers"),
                                 F.count(F.lit(1)).alias("rows"))


def attribute_orders(orders: DataFrame, inquiries: DataFrame, utc_offset_hours: float = 8.0) -> DataFrame:
    """``order_id, uid, ts, source, wait_seconds``: every distinct order with the same user's latest inquiry
    at or before it (both NULL without one). Of inquiries at the same instant the smallest source counts.

    Each user's days are ranked apart: the last inquiry of earlier days comes from a per-day table, so an
    agency with a large share of all orders is spread over its days."""
    asked = F.col("ask_time").cast("timestamp_ntz")
    wall = F.unix_date(F.to_date(asked)).cast("bigint") * 86400 + F.hour(asked) * 3600 + F.minute(asked) * 60
    micros = F.extract(F.lit("SECOND"), asked) * 1_000_000
    asks = (inquiries.where(F.col("uid").isNotNull() & F.col("ask_time").isNotNull())
            .select("uid", ((wall - int(utc_offset_hours * 3600)) * 1_000_000 + micros).cast("bigint").alias("at"), "source")
            .groupBy("uid", "at").agg(F.min("source").alias("source")))
    events = (orders.select("order_id", "uid", "ts").distinct()
              .select("uid", (F.col("ts") * 1_000_000).alias("at"), F.struct("order_id", "ts").alias("order"),
                      F.lit(None).cast("struct<at:bigint,source:string>").alias("ask"))
              .unionByName(asks.select("uid", "at", F.lit(None).cast("struct<order_id:string,ts:bigint>").alias("order"),
                                       F.struct("at", "source").alias("ask")))
              .withColumn("day", F.floor(F.col("at") / 86_400_000_000)))
    so_far = Window.partitionBy("uid", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.where("uid IS NOT NULL AND day IS NOT NULL").groupBy("uid", "day").agg(F.max("ask").alias("last"))
            .select("uid", "day", F.max("last").over(earlier).alias("before")))
    ask = F.coalesce("same_day", "before")
    return (events.withColumn("same_day", F.max("ask").over(so_far)).where(F.col("order").isNotNull())
            .join(days, ["uid", "day"], "left")
            .select("order.order_id", "uid", "order.ts", ask["source"].alias("source"),
                    F.floor((F.col("at") - ask["at"]) / 1_000_000).cast("bigint").alias("wait_seconds")))
