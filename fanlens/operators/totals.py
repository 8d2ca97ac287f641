"""Totals from raw comma-separated exports (leaderboard counts and ragged revenue lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import DECIMAL
from fanlens.sources.text import split_fields


def leaderboard(lines: DataFrame, line: str = "line") -> DataFrame:
    """``key, total``: lines with at least two fields and no double quote; field 1 must be an
    integer. Summed by field 0 (exact text), largest first, ties by key."""
    f = F.split(F.col(line), ",", -1)
    cnt = F.get(f, 1)
    value = F.when(cnt.rlike(r"^[+-]?[0-9]+\z"), cnt.try_cast("bigint"))
    kept = (lines.where(~F.col(line).contains('"'))
            .select(F.get(f, 0).alias("key"), F.size(f).alias("n"), value.alias("v"))
            .where((F.col("n") >= 2) & F.col("v").isNotNull()))
    return (kept.groupBy("key").agg(F.sum("v").cast("bigint").alias("total"))
            .orderBy(F.col("total").desc(), F.col("key").asc()))


def revenue_by_user(lines: DataFrame, line: str = "line", min_fields: int = 30,
                    from_end: int = 20, contains: str | None = None) -> DataFrame:
    """``uid, revenue``: for lines of at least ``min_fields`` fields after trailing empty fields
    are removed, the amount ``from_end``-th from the end summed by field 2. Lines whose user or
    amount does not parse are dropped. ``contains`` keeps only lines holding that text."""
    src = lines.where(F.col(line).contains(contains)) if contains else lines
    f = split_fields(line, ",", strip_trailing_empty=True)
    df = src.select(f.alias("f")).where(F.size("f") >= min_fields)
    user_txt = F.get(F.col("f"), 2)
    amount_txt = F.element_at(F.col("f"), -from_end)
    out = df.select(F.when(user_txt.rlike(r"^[0-9]+\z"), user_txt.try_cast("bigint")).alias("uid"),
                    F.when(amount_txt.rlike(DECIMAL), amount_txt.try_cast("double")).alias("amount"))
    out = out.where(F.col("uid").isNotNull() & F.col("amount").isNotNull())
    return out.groupBy("uid").agg(F.sum("amount").alias("revenue"))
