"""RFM feature jobs, cut-offs, rule labels, new-user labels and the current label table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.operators import rfm as R
from fanlens.operators import segments as S
from fanlens.operators.stats import feature_summary
from fanlens.session import job_dir, save_table
from fanlens.sources.tables import read_table
from fanlens.sources.text import write_delimited
from fanlens.sources.outputs import read_partitions, write_partitions

SINCE = "20251101"
AS_OF = "2026-02-01"
NEW_USER_SINCE = "20260125"
PROFILE_COLUMNS = ["r", "f", "m", "log_f", "log_m", "r_scaled"]


def report_orders(spark: SparkSession, data_dir: str, since: str | None = SINCE,
                  until: str | None = None) -> DataFrame:
    """Both spend reports unified as ``uid, amount, order_date`` (partitions since ``since``)."""
    return R.unify_orders(read_table(spark, data_dir, "spend_report"),
                          read_table(spark, data_dir, "fans_report"), since, until)


def monthly_features(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF,
                     until: str | None = None) -> DataFrame:
    """The monthly feature table. Users are aggregated and written once; scaling, cut-offs, labels and
    models read those rows."""
    return R.feature_table(report_orders(spark, data_dir, since, until), as_of)


def monthly_rfm_features(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Monthly feature job: both reports since ``since`` -> per-payer r, f, m -> keep m >= 1 ->
    logs -> recency scaled 0-5. Writes the feature table (replacing it) and returns it."""
    feats = monthly_features(spark, data_dir, since, as_of)
    return save_table(feats, f"{job_dir(spark, 'monthly_rfm_features', out_dir, data_dir)}/features")


def order_log_rfm_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF, cpm: float = 21.0,
                           out_dir: str | None = None) -> DataFrame:
    """Feature job over the raw order log: repeated lines count once, exposures priced at ``cpm``
    per thousand, days in UTC+8. Writes the feature table and its column profile."""
    orders = R.price_orders(read_table(spark, data_dir, "boost_orders"), cpm=cpm, dedupe=True)
    root = job_dir(spark, "order_log_rfm_features", out_dir, data_dir)
    feats = save_table(R.feature_table(orders, as_of), f"{root}/features")
    save_table(feature_summary(feats, ["r", "f", "m", "log_f", "log_m"]), f"{root}/profile")
    return feats


def piecewise_rfm_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                           f_knee: float = 10.0, m_knee: float = 1761363432.594561,
                           out_dir: str | None = None) -> DataFrame:
    """Follower-promotion orders (``_fans`` files), raw exposures as money, no dedupe; min-max
    recency and two-piece scaling of frequency and money. Writes the r, f, m profile."""
    log = read_table(spark, data_dir, "boost_orders").where(F.col("file_name").endswith("_fans"))
    orders = R.price_orders(log, cpm=None, dedupe=False)
    feats = R.piecewise_features(orders, as_of, f_knee, m_knee)
    root = job_dir(spark, "piecewise_rfm_features", out_dir, data_dir)
    feats = save_table(feats, f"{root}/features")
    save_table(feature_summary(feats, ["r", "f", "m"]), f"{root}/profile")
    return feats


def quantile_rfm_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                        relative_error: float = 0.1) -> DataFrame:
    """Equal-frequency buckets of r (5), f (3) and m (5) over follower-promotion buyers."""
    log = read_table(spark, data_dir, "boost_orders").where(F.col("file_name").endswith("_fans"))
    base = R.rfm(R.price_orders(log, cpm=None, dedupe=False), as_of)
    return R.quantile_scores(base, {"r": 5, "f": 3, "m": 5}, relative_error)


def new_user_labels(spark: SparkSession, data_dir: str, since: str = NEW_USER_SINCE,
                    run_day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Entry-stage users since ``since``, written as one space-separated file under a folder
    named by the run day."""
    labels = R.label_new_users(read_table(spark, data_dir, "inquiries"),
                               read_table(spark, data_dir, "spend_report"),
                               read_table(spark, data_dir, "fans_report"), since)
    root = job_dir(spark, "new_user_labels", out_dir, data_dir)
    run_day = run_day or _dt.date.today().strftime("%Y%m%d")
    labels = save_table(labels, f"{root}/table")
    write_delimited(labels, root, sep=" ", single_file=True, run_date=run_day)
    return labels


def rfm_feature_profile(spark: SparkSession, data_dir: str, since: str = SINCE,
                        as_of: str = AS_OF) -> DataFrame:
    """count, mean, sample stddev, min and max of each monthly feature column."""
    return feature_summary(monthly_features(spark, data_dir, since, as_of), PROFILE_COLUMNS)


def segment_thresholds(spark: SparkSession, data_dir: str, since: str = SINCE,
                       as_of: str = AS_OF) -> DataFrame:
    """Daily cut-offs: means and exact order statistics of the feature table (one row)."""
    feats = monthly_features(spark, data_dir, since, as_of)
    return S.thresholds_frame(spark, S.thresholds(feats))


def rule_labels_for(spark, data_dir, since=SINCE, as_of=AS_OF, until=None) -> DataFrame:
    feats = monthly_features(spark, data_dir, since, as_of, until)
    return S.rule_labels(feats, S.thresholds(feats))


def rule_segment_labels(spark: SparkSession, data_dir: str, since: str = SINCE,
                        as_of: str = AS_OF) -> DataFrame:
    """Every buyer named from its own features against the daily cut-offs, with value score."""
    return rule_labels_for(spark, data_dir, since, as_of)


LABELS = "uid bigint, segment string, lifecycle string, score double, day string"


def merge_labels(today: DataFrame, path: str, day: str) -> DataFrame:
    """Add a day's labels to the table at ``path`` and return every user's latest row. Merging a day again
    replaces what it wrote; users that a later day doesn't label keep theirs."""
    write_partitions(today.withColumn("day", F.lit(day)), path, "day")
    latest = F.max_by(F.struct("segment", "lifecycle", "score"), "day")
    return read_partitions(today.sparkSession, path, LABELS, "day").groupBy("uid").agg(latest.alias("l")).select("uid", "l.*")


def day_labels(rule: DataFrame, new_users: DataFrame) -> DataFrame:
    """One row per uid of either input; a rule label wins over an entry-stage label."""
    cols = ["uid", "segment", "lifecycle", "score"]
    return rule.select(*cols).unionByName(
        new_users.select(*cols).join(rule.select("uid"), "uid", "left_anti"))


def current_user_labels(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                        since: str = SINCE, new_since: str = NEW_USER_SINCE,
                        out_dir: str | None = None) -> DataFrame:
    """Merge the day's rule labels and entry-stage users into the current label table. Rerunning a day leaves
    the table unchanged."""
    rule = rule_labels_for(spark, data_dir, since, as_of)
    new = R.label_new_users(read_table(spark, data_dir, "inquiries"),
                            read_table(spark, data_dir, "spend_report"),
                            read_table(spark, data_dir, "fans_report"), new_since)
    root = job_dir(spark, "current_user_labels", out_dir, data_dir)
    return merge_labels(day_labels(rule, new), root, as_of)


def segment_migration(spark: SparkSession, data_dir: str, new_since: str = SINCE,
                      new_as_of: str = AS_OF, old_since: str = SINCE, old_until: str = "20251231",
                      old_as_of: str = "2026-01-01") -> DataFrame:
    """Month-over-month movement between rule segments, each month with its own scaling and
    cut-offs."""
    new = rule_labels_for(spark, data_dir, new_since, new_as_of).select(
        "uid", F.col("segment").alias("new_segment"))
    old = rule_labels_for(spark, data_dir, old_since, old_as_of, until=old_until).select(
        "uid", F.col("segment").alias("old_segment"))
    both = old.join(new, "uid", "full_outer")
    moved = F.coalesce(F.col("old_segment").isNotNull() & F.col("new_segment").isNotNull()
                       & (F.col("old_segment") != F.col("new_segment")), F.lit(False))
    return both.select("uid", "old_segment", "new_segment", moved.alias("moved"))


def segment_sizes_by_day(spark: SparkSession, data_dir: str, first: str = "2026-01-01", last: str = AS_OF,
                         since: str = SINCE) -> DataFrame:
    """Users per rule segment and lifecycle on every labelling day, to watch segments drift between monthly
    model refits."""
    orders = R.unify_orders(read_table(spark, data_dir, "spend_report"), read_table(spark, data_dir, "fans_report"), since,
                            keep=("dt",))
    return S.daily_segment_sizes(orders, _dt.date.fromisoformat(first), _dt.date.fromisoformat(last))


def incremental_rfm_merge(spark: SparkSession, data_dir: str, since: str = SINCE,
                          partitions_per_merge: int | None = None, max_merges: int | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Keep per-payer order state (last order day, order rows, money) current by adding report partitions
    (``dt``) in dt order, each exactly once.

    The state is a Parquet table with one partition per ``dt``, which also records what was merged: a stopped run
    resumes after the last one, and a day written twice replaces itself. ``partitions_per_merge`` bounds the
    days aggregated at a time (all pending ones by default; the result is the same either way) and
    ``max_merges`` the steps of one run (a later run continues)."""
    # State that starts on another day is another state.
    path = f"{job_dir(spark, 'incremental_rfm_merge', out_dir, data_dir)}/since-{since}"
    schema = "uid bigint, last_order_date date, f bigint, m double, dt string"
    spend = read_table(spark, data_dir, "spend_report").where(F.col("dt") >= since)
    fans = read_table(spark, data_dir, "fans_report").where(F.col("dt") >= since)
    merged = read_partitions(spark, path, schema, "dt").select("dt").distinct()
    pending = [r.dt for r in spend.select("dt").union(fans.select("dt")).distinct().join(merged, "dt", "left_anti").orderBy("dt").collect()]
    step = partitions_per_merge or len(pending) or 1
    for i in range(0, len(pending), step)[:max_merges]:
        days = F.col("dt").between(pending[i], pending[min(i + step, len(pending)) - 1]) & F.col("dt").isin(pending[i:i + step])
        orders = R.unify_orders(spend.where(days), fans.where(days), keep=("dt",))
        write_partitions(orders.groupBy("dt", "uid").agg(F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("f"),
                                                         F.sum("amount").cast("double").alias("m")), path, "dt")
    return read_partitions(spark, path, schema, "dt").groupBy("uid").agg(
        F.max("last_order_date").alias("last_order_date"), F.sum("f").alias("f"), F.sum("m").alias("m"))
