"""Data-quality reports of the raw tables, one row per daily file or partition.

Each report is one grouped aggregate with conditional counts, so a table is read once and only
per-file partial counts cross the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import file_day, local_date_of_epoch, payer, valid_yyyymmdd
from fanlens.functions.tags import parse_tag_entry, tag_entries

LINE = ["order_id", "uid", "exposures", "ts"]


def order_log_quality(boost_orders: DataFrame, utc_offset_hours: float = 8.0) -> DataFrame:
    """Per daily file: ``lines``; ``repeated`` (rows minus distinct lines in the file);
    ``null_exposures``; ``late`` (UTC+8 day of ts before the file day); ``resent`` (rows whose
    order id has more than one distinct ts anywhere in the log)."""
    resent_ids = (boost_orders.groupBy("order_id").agg(F.count_distinct("ts").alias("k"))
                  .where(F.col("k") > 1).select("order_id", F.lit(True).alias("resent")))
    per_line = (boost_orders.groupBy("file_name", *LINE).agg(F.count(F.lit(1)).alias("c"))
                .join(resent_ids, "order_id", "left"))
    late = local_date_of_epoch("ts", utc_offset_hours) < file_day("file_name")
    c = F.col("c")
    return per_line.groupBy("file_name").agg(
        F.sum(c).cast("bigint").alias("lines"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.sum(F.when(F.col("exposures").isNull(), c).otherwise(0)).cast("bigint").alias("null_exposures"),
        F.sum(F.when(late, c).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(F.col("resent"), c).otherwise(0)).cast("bigint").alias("resent"))


def spend_report_validation(spend_report: DataFrame) -> DataFrame:
    """Per ``dt``: rows, null payer, null amount, bad day, late (valid day before dt), repeated
    (rows minus distinct rows) and negative net spend."""
    cols = spend_report.columns
    per_row = spend_report.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    day = valid_yyyymmdd("post_date")
    c = F.col("c")

    def count_if(cond):
        return F.sum(F.when(cond, c).otherwise(0)).cast("bigint")
    return per_row.groupBy("dt").agg(
        F.sum(c).cast("bigint").alias("rows"),
        count_if(payer().isNull()).alias("null_payer"),
        count_if(F.col("consume").isNull()).alias("null_amount"),
        count_if(day.isNull()).alias("bad_date"),
        count_if(day.isNotNull() & (day < valid_yyyymmdd("dt"))).alias("late"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        count_if((F.col("consume") - F.col("refund_consume")) < 0).alias("negative"))


def tag_entry_quality(user_tags: DataFrame) -> DataFrame:
    """Per snapshot: rows, null lists, empty lists, non-empty entries, valid and invalid entries,
    and valid entries whose tag already occurred in the same list. Entries are examined inside
    each row (array functions), so only per-snapshot partial counts are shuffled."""
    entries = F.filter(F.split(F.col("tags"), ","), lambda e: e != "")
    valid_tags = F.transform(F.filter(entries, lambda e: parse_tag_entry(e)[2]),
                             lambda e: parse_tag_entry(e)[0])
    per = user_tags.select(
        "dt", F.col("tags").isNull().alias("is_null"), (F.col("tags") == "").alias("is_empty"),
        F.coalesce(F.size(entries), F.lit(0)).alias("n_entries"),
        F.coalesce(F.size(valid_tags), F.lit(0)).alias("n_valid"),
        F.coalesce(F.size(valid_tags) - F.size(F.array_distinct(valid_tags)), F.lit(0)).alias("n_rep"))
    return per.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_null").alias("null_lists"),
        F.count_if(F.coalesce(F.col("is_empty"), F.lit(False))).alias("empty_lists"),
        F.sum("n_entries").cast("bigint").alias("entries"),
        F.sum("n_valid").cast("bigint").alias("valid"),
        (F.sum("n_entries") - F.sum("n_valid")).cast("bigint").alias("invalid"),
        F.sum("n_rep").cast("bigint").alias("repeated_tags"))


def key_concentration(df: DataFrame, key: Column, name: str, top: int = 10) -> DataFrame:
    """One row for a table: ``source, rows, keys, top_key, top_rows, top_share, top_n_share`` where
    the top key and the ``top`` largest keys' share of rows show how skewed the table is on that
    key (NULL keys count as rows but not as keys). Per-key counts are partially aggregated
    before the shuffle; only the ``top`` largest reach the final step."""
    counts = df.select(key.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    keyed = counts.where(F.col("k").isNotNull())
    biggest = keyed.orderBy(F.col("n").desc(), F.col("k").asc()).limit(top)
    total = counts.select(F.sum("n")).scalar()
    n_keys = keyed.select(F.count(F.lit(1))).scalar()
    first = biggest.orderBy(F.col("n").desc(), F.col("k").asc()).limit(1)
    top_sum = biggest.select(F.sum("n")).scalar()
    return first.select(F.lit(name).alias("source"), total.cast("bigint").alias("rows"), n_keys.alias("keys"),
                        F.col("k").cast("bigint").alias("top_key"), F.col("n").alias("top_rows"),
                        (F.col("n") / total).alias("top_share"), (top_sum / total).alias("top_n_share"))


def tag_list_coverage(user_tags: DataFrame, tag_list: DataFrame) -> DataFrame:
    """``dt, entries, known, share, unknown_tags, unused_tags`` over distinct rows of ``user_tags``; tags
    are compared exactly. ``share`` is NULL for a snapshot without valid entries."""
    rows = user_tags.select("dt", "uid", "tags").distinct()
    counts = tag_entries(rows, keep=("dt",)).groupBy("dt", "tag").agg(F.count(F.lit(1)).alias("n"))
    listed = tag_list.select("tag").distinct().withColumn("listed", F.lit(True))
    known = F.coalesce("listed", F.lit(False))
    found = counts.join(listed, "tag", "left").groupBy("dt").agg(
        F.sum("n").alias("entries"), F.sum(F.when(known, F.col("n"))).alias("known"),
        F.count_if(~known).alias("unknown_tags"), F.count_if(known).alias("used"))
    size = listed.select(F.count(F.lit(1))).scalar()
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return rows.select("dt").distinct().join(found, "dt", "left").select(
        "dt", zero("entries").alias("entries"), zero("known").alias("known"), (zero("known") / F.col("entries")).alias("share"),
        zero("unknown_tags").alias("unknown_tags"), (size - zero("used")).alias("unused_tags"))
