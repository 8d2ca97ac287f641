"""Recency, frequency and money (RFM) features of paying customers.

Order sources are normalised to ``uid, amount, order_date`` first; everything after that is one
grouped aggregate per user plus column arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import compact_day, file_day, local_date_of_epoch, payer, valid_yyyymmdd
from fanlens.operators.stats import minmax_scale, piecewise_scale
from fanlens.session import written
from fanlens.sources.tables import read_partitions

ORDER_LINE_COLUMNS = ["order_id", "uid", "exposures", "ts"]


def spend_orders(spend_report: DataFrame, since: str | None = None, until: str | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Primary spend report as orders: the payer (agent if it booked spend, else the customer),
    amount = spend - refund, order day from ``post_date`` (``yyyyMMdd`` only). Invalid rows
    (no payer, no amount, bad day) are dropped; repeated rows are kept."""
    df = read_partitions(spend_report, "dt", since=since, until=until)
    out = df.select(payer().alias("uid"),
                    (F.col("consume") - F.col("refund_consume")).alias("amount"),
                    valid_yyyymmdd("post_date").alias("order_date"), *keep)
    return out.where(F.col("uid").isNotNull() & F.col("amount").isNotNull()
                     & F.col("order_date").isNotNull())


def fans_orders(fans_report: DataFrame, since: str | None = None, until: str | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Secondary (follower promotion) report as orders: customer, gross spend, day with dashes
    removed. Invalid rows are dropped; repeated rows are kept."""
    df = read_partitions(fans_report, "dt", since=since, until=until)
    out = df.select(F.col("cust_uid").alias("uid"), F.col("consume").alias("amount"),
                    compact_day("post_date").alias("order_date"), *keep)
    return out.where(F.col("uid").isNotNull() & F.col("amount").isNotNull()
                     & F.col("order_date").isNotNull())


def unify_orders(spend_report: DataFrame, fans_report: DataFrame, since: str | None = None,
                 until: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both spend reports as one order table ``uid, amount, order_date`` and the columns ``keep``
    (duplicates kept)."""
    return spend_orders(spend_report, since, until, keep).unionByName(fans_orders(fans_report, since, until, keep))


def price_orders(order_log: DataFrame, cpm: float | None = 21.0, dedupe: bool = True,
                 utc_offset_hours: float = 8.0) -> DataFrame:
    """Order log as orders: repeated lines (equal order id, user, exposures and time, whatever
    the file) count once; an order id sent again with a new time is another order. Null
    exposures are dropped; amount = exposures / 1000 * cpm, or raw exposures when ``cpm`` is None."""
    df = order_log.select(*ORDER_LINE_COLUMNS).where(F.col("exposures").isNotNull())
    if dedupe:
        df = df.dropDuplicates(ORDER_LINE_COLUMNS)
    amount = (F.col("exposures") / 1000.0 * F.lit(float(cpm))) if cpm is not None \
        else F.col("exposures").cast("double")
    return df.select("uid", amount.alias("amount"), local_date_of_epoch("ts", utc_offset_hours).alias("order_date"))


def _as_date(as_of) -> object:
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of


def rfm(orders: DataFrame, as_of) -> DataFrame:
    """``uid, r, f, m``: r = days from the latest order day to ``as_of``, f = order rows,
    m = sum of amounts. One grouped aggregate (partial aggregation before the shuffle)."""
    as_of = F.lit(_as_date(as_of))
    return (orders.groupBy("uid")
            .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("f"),
                 F.sum("amount").cast("double").alias("m"))
            .select("uid", F.datediff(as_of, F.col("_last")).cast("int").alias("r"), "f", "m"))


def log_features(rfm_df: DataFrame, min_m: float = 1.0) -> DataFrame:
    """Keep users with m >= ``min_m`` (after aggregating) and add log_f = log2 f, log_m = log10 m."""
    return (rfm_df.where(F.col("uid").isNotNull() & (F.col("m") >= min_m))
            .withColumn("log_f", F.log2(F.col("f").cast("double")))
            .withColumn("log_m", F.log10("m")))


def feature_table(orders: DataFrame, as_of, min_m: float = 1.0) -> DataFrame:
    """``uid, r, f, m, log_f, log_m, r_scaled`` with r scaled to 0-5 over the
    kept users. The users are written once, so their orders are not read again for the bounds."""
    feats = written(log_features(rfm(orders, as_of), min_m), "rfm")
    return minmax_scale(feats, "r", 5.0, out="r_scaled").select(
        "uid", "r", "f", "m", "log_f", "log_m", "r_scaled")


def piecewise_features(orders: DataFrame, as_of, f_knee: float = 10.0,
                       m_knee: float = 1761363432.594561) -> DataFrame:
    """RFM with min-max recency and two-piece scaling of frequency and money."""
    base = written(rfm(orders, as_of), "rfm")
    out = minmax_scale(base, "r", 5.0, out="r_scaled")
    out = piecewise_scale(out, "f", f_knee, out="f_scaled")
    out = piecewise_scale(out, "m", m_knee, out="m_scaled")
    return out.select("uid", "r", "f", "m", "r_scaled", "f_scaled", "m_scaled")


def quantile_scores(rfm_df: DataFrame, buckets: dict[str, int] | None = None,
                    relative_error: float = 0.1) -> DataFrame:
    """Equal-frequency bucket numbers (from 0, rising with the value) for each column, from one
    multi-column approximate quantile pass. Equal split points merge."""
    from pyspark.ml.feature import QuantileDiscretizer

    buckets = buckets or {"r": 5, "f": 3, "m": 5}
    cols = list(buckets)
    disc = QuantileDiscretizer(inputCols=cols, outputCols=[f"{c}__b" for c in cols],
                               numBucketsArray=[buckets[c] for c in cols],
                               relativeError=relative_error, handleInvalid="keep")
    casted = rfm_df.select("*", *[F.col(c).cast("double").alias(f"{c}__d") for c in cols])
    disc = disc.setInputCols([f"{c}__d" for c in cols])
    out = disc.fit(casted).transform(casted)
    return out.select(*rfm_df.columns, *[F.col(f"{c}__b").cast("int").alias(f"{c}_bucket") for c in cols])


def label_new_users(inquiries: DataFrame, spend_report: DataFrame, fans_report: DataFrame,
                    since: str) -> DataFrame:
    """Entry-stage users: distinct inquirers with a file day >= ``since`` who have no order row
    in either report since that day (amounts do not matter; NULL ids never empty the result)."""
    since_day = valid_yyyymmdd(F.lit(since))
    inquirers = (inquiries.where(file_day("file_name") >= since_day)
                 .select("uid").where(F.col("uid").isNotNull()).distinct())
    spend = read_partitions(spend_report, "dt", since=since).select(payer().alias("uid"))
    fans = read_partitions(fans_report, "dt", since=since).select(F.col("cust_uid").alias("uid"))
    buyers = spend.unionByName(fans).where(F.col("uid").isNotNull()).distinct()
    return (inquirers.join(buyers, "uid", "left_anti")
            .select("uid", F.lit("entry").alias("segment"), F.lit("entry").alias("lifecycle"),
                    F.lit(0.1).alias("score")))
