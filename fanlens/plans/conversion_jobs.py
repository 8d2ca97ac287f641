"""Conversion jobs: purchase history, prospects, funnel, weekly cohort report, inquiry file
days, conversion by lifecycle and daily inquirer estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.operators import conversion as V
from fanlens.operators import rfm as R
from fanlens.session import job_dir, save_table
from fanlens.sources.tables import read_table
from fanlens.sources.outputs import write_text_file

WINDOW_START = "2026-01-08"
WINDOW_DAYS = 7


def _hist(spark, data_dir, start=WINDOW_START):
    return V.history(read_table(spark, data_dir, "boost_orders"), start)


def purchase_counts(spark: SparkSession, data_dir: str, start: str = WINDOW_START) -> DataFrame:
    """Past non-follower purchases per user before the conversion window."""
    return V.purchase_counts(_hist(spark, data_dir, start))


def purchase_histogram(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                       limit: int = 10) -> DataFrame:
    """Users per past purchase count, for the ten smallest counts."""
    return V.purchase_histogram(V.purchase_counts(_hist(spark, data_dir, start)), limit)


def prospects(spark: SparkSession, data_dir: str, start: str = WINDOW_START) -> DataFrame:
    """Inquirers who never bought a follower promotion before the window."""
    return V.prospects(read_table(spark, data_dir, "inquiries"), _hist(spark, data_dir, start))


def funnel_totals(spark: SparkSession, data_dir: str, start: str = WINDOW_START) -> DataFrame:
    """Past buyers, inquirers and prospects (exact counts, one row)."""
    return V.funnel_totals(read_table(spark, data_dir, "inquiries"), _hist(spark, data_dir, start))


def weekly_conversion_report(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                             days: int = WINDOW_DAYS, out_dir: str | None = None) -> DataFrame:
    """Per window day and purchase-history cohort: distinct buyers over distinct inquirers.
    Also writes the purchase histogram and the funnel totals beside the report."""
    inquiries = read_table(spark, data_dir, "inquiries")
    orders = read_table(spark, data_dir, "boost_orders")
    root = job_dir(spark, "weekly_conversion_report", out_dir, data_dir)
    hist = V.history(orders, start)
    save_table(V.purchase_histogram(V.purchase_counts(hist)), f"{root}/purchase_histogram")
    save_table(V.funnel_totals(inquiries, hist), f"{root}/funnel_totals")
    return save_table(V.cohort_conversion(inquiries, orders, start, days), f"{root}/report")


def inquiry_file_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inquiry rows with the file day beside the inquiry's own date; rows whose file name has
    no valid day are dropped and their number written to ``<job>/dropped``."""
    from fanlens.functions.columns import file_day
    inquiries = read_table(spark, data_dir, "inquiries")
    dropped = inquiries.where(file_day("file_name").isNull()).count()
    write_text_file(spark, f"{job_dir(spark, 'inquiry_file_days', out_dir, data_dir)}/dropped", [str(dropped)])
    return V.inquiry_days(inquiries)


def segment_conversion(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                       days: int = WINDOW_DAYS, as_of: str = "2026-02-01",
                       since: str = "20251101", new_since: str = "20260125") -> DataFrame:
    """Conversion of the window's inquirers by their current lifecycle segment."""
    from fanlens.plans.rfm_jobs import day_labels, rule_labels_for
    labels = day_labels(rule_labels_for(spark, data_dir, since, as_of),
                        R.label_new_users(read_table(spark, data_dir, "inquiries"),
                                          read_table(spark, data_dir, "spend_report"),
                                          read_table(spark, data_dir, "fans_report"), new_since))
    return V.segment_conversion(read_table(spark, data_dir, "inquiries"),
                                read_table(spark, data_dir, "boost_orders"), labels, start, days)


def approx_daily_inquirers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct inquirers and exact rows per file day."""
    return V.approx_daily_inquirers(read_table(spark, data_dir, "inquiries"), rsd)


def inquiry_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price inquiry that led to each order, and the seconds between them; also writes the orders per
    page inquired from."""
    root = job_dir(spark, "inquiry_attribution", out_dir, data_dir)
    orders = save_table(V.attribute_orders(read_table(spark, data_dir, "boost_orders"),
                                           read_table(spark, data_dir, "inquiries")), f"{root}/orders")
    save_table(orders.groupBy("source").agg(F.count(F.lit(1)).alias("orders")), f"{root}/by_source")
    return orders
