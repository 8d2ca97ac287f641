"""Small worked examples whose answers follow from the definitions, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fanlens.functions.tags import tag_entries
from fanlens.operators import conversion as V
from fanlens.operators import rfm as R
from fanlens.operators import segments as S
from fanlens.operators import totals as T
from fanlens.operators.stats import order_statistics, piecewise_scale, sorted_index


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_rfm_from_order_log(spark):
    rows = [("o1", 1, 1000, 1704067200), ("o1", 1, 1000, 1704067200), ("o1", 1, 2000, 1704758400),
            ("o2", 2, 100, 1704067200), ("o3", 3, 10000, 1704412800), ("o4", 4, 10, 1704412800),
            ("o5", 5, None, 1704412800)]
    log = spark.createDataFrame(rows, "order_id string, uid bigint, exposures bigint, ts bigint")
    feats = {r["uid"]: r for r in R.feature_table(R.price_orders(log, 21.0, utc_offset_hours=0), "2024-01-10").collect()}
    assert set(feats) == {1, 2, 3}
    expect = {1: (1, 2, 63.0, 0.0, 1.0, 1.799341), 2: (9, 1, 2.1, 5.0, 0.0, 0.322219),
              3: (5, 1, 210.0, 2.5, 0.0, 2.322219)}
    for uid, (r, f, m, rs, lf, lm) in expect.items():
        row = feats[uid]
        assert (row["r"], row["f"]) == (r, f)
        assert close(row["m"], m) and close(row["r_scaled"], rs) and close(row["log_f"], lf) and close(row["log_m"], lm)
    scores = {r["uid"]: r["score"] for r in R.feature_table(R.price_orders(log, 21.0, utc_offset_hours=0), "2024-01-10")
              .select("uid", S.value_score((1, 1, 5)).alias("score")).collect()}
    assert close(scores[1], 9.996703) and close(scores[2], 6.611096) and close(scores[3], 14.111096)


def test_piecewise_scale_drops_past_the_knee(spark):
    df = spark.createDataFrame([(1,), (10,), (11,), (20,)], "f bigint")
    got = sorted((r["f"], r["f_scaled"]) for r in piecewise_scale(df, "f", 10.0).collect())
    assert [round(x, 6) for _, x in got] == [0.0, 5.0, 4.1, 5.0]


def test_order_statistics_positions(spark):
    df = spark.createDataFrame([(float(x),) for x in [6, 1, 5, 2, 4, 3, 4]], "x double")
    got = order_statistics(df, "x", {"median": lambda n: n // 2, "q3": lambda n: (n // 4) * 3}, partitions=3)
    # sorted: 1 2 3 4 4 5 6; n = 7; positions 3 and 3
    assert got["median"] == 4.0 and got["q3"] == 4.0
    six = spark.createDataFrame([(float(x),) for x in range(1, 7)], "x double")
    got = order_statistics(six, "x", {"median": lambda n: n // 2, "q3": lambda n: (n // 4) * 3}, partitions=4)
    assert got["median"] == 4.0 and got["q3"] == 4.0


def test_sorted_index_is_dense_code_point_order(spark):
    tags = ["b", "a", "é", "B", "🍜", "a ", "", "中"]
    df = spark.createDataFrame([(t,) for t in tags + ["a"]], "tag string")
    got = {r["tag"]: r["i"] for r in sorted_index(df, "tag", "i", partitions=3).collect()}
    assert [t for t, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(set(tags))
    assert sorted(got.values()) == list(range(len(set(tags))))


def test_centre_flags_daily_and_training():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    t = {"mean_r": 2.0, "q3_f": 3.0, "median_m": 2.0, "median_r": 2.0, "mean_f": 3.0}
    df = spark.createDataFrame([(1.0, 2.996, 2.0)], "r double, f double, m double")
    seg, life = S.segment_columns(*S.daily_flags(F.col("r"), F.col("f"), F.col("m"), t))
    seg2, _ = S.segment_columns(*S.training_flags(F.col("r"), F.col("f"), F.col("m"), t))
    row = df.select(seg.alias("a"), life.alias("b"), seg2.alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == ("peak_high_value", "peak", "growth_low_value")


def test_cohort_conversion_example(spark):
    orders = [(1, "20260101_fans"), (1, "20260101_nonfans"), (2, "20260101_nonfans")]
    orders += [(3, "20260101_nonfans")] * 7
    orders += [(1, "20260108_nonfans"), (2, "20260108_nonfans"), (3, "20260108_nonfans"), (10, "20260108_fans")]
    boost = spark.createDataFrame([(f"PO{i}", u, 1, 0, f) for i, (u, f) in enumerate(orders)],
                                  "order_id string, uid bigint, exposures bigint, ts bigint, file_name string")
    # Made-up inquiries; the last one has a file name without a day and is ignored.
    inq = spark.createDataFrame([(1, "20260108.data"), (1, "20260108.data"), (10, "20260108.data"),
                                 (11, "20260108.data"), (12, "bad.data")], "uid bigint, file_name string")
    got = {r["cohort"]: (r["buyers"], r["inquirers"], r["rate"])
           for r in V.cohort_conversion(inq, boost, "2026-01-08", days=1).collect()}
    assert got[0] == (1, 2, 0.5) and got[1] == (2, 1, 2.0) and got[6] == (1, 0, None)
    assert all(got[c] == (0, 0, None) for c in range(2, 6))
    hist = V.history(boost, "2026-01-08")
    tot = V.funnel_totals(inq.where(F.col("file_name") != "bad.data"), hist).first()
    assert (tot["buyers"], tot["inquirers"], tot["prospects"]) == (1, 3, 2)


def test_tag_entries_odd_lists(spark):
    # Made-up tag lists with every kind of malformed entry.
    df = spark.createDataFrame([(1, "a:1,,b:,c,d:1.5,e:007,a:2,:3, f :4,"), (2, None), (3, ""),
                                (4, "g:99999999999999999999,h:x1,i:5")], "uid bigint, tags string")
    got = sorted((r["uid"], r["tag"], r["score"]) for r in tag_entries(df).collect())
    assert got == [(1, "", 3), (1, " f ", 4), (1, "a", 1), (1, "a", 2), (1, "e", 7), (4, "i", 5)]


def test_score_suffix_cut(spark):
    df = spark.createDataFrame([(1, "x:300,y:12,z:5")], "uid bigint, tags string")
    got = sorted((r["tag"], r["score"]) for r in tag_entries(df, drop_digits=2).collect())
    assert got == [("x", 3)]


def _cf_ratings(spark):
    rows = [(1, "a", 5.0), (1, "b", 3.0), (2, "a", 4.0), (2, "b", 1.0), (2, "c", 2.0),
            (3, "b", 2.0), (3, "c", 5.0), (4, "d", 1.0)]
    return spark.createDataFrame(rows, "user bigint, item string, rating double")


def test_raw_export_totals(spark):
    lines = spark.createDataFrame([("a,2",), ("a,3",), ("b,9",), ('"c",4',), ("d",), ("e,1x",)], "line string")
    assert [(x["key"], x["total"]) for x in T.leaderboard(lines).collect()] == [("b", 9), ("a", 5)]
    def line(n, amount_at):
        f = ["0"] * n
        f[2] = "77"
        f[amount_at] = "1.5"
        return ",".join(f)
    rev = spark.createDataFrame([(line(30, 10),), (line(31, 11),), (line(29, 9),), (line(30, 10) + ",,,",),
                                 *((line(30, 10).replace("1.5", x),) for x in ("-", "1.5d", "0x1p3", "Infinity", "NaN", "1\n"))],
                                "line string")
    rev = rev.union(spark.createDataFrame([(line(30, 10).replace("77", "77\n"),)], "line string"))
    got = T.revenue_by_user(rev).collect()
    assert len(got) == 1 and got[0]["uid"] == 77 and close(got[0]["revenue"], 4.5)


def test_new_user_labels_ignore_null_buyers(spark):
    inq = spark.createDataFrame([(1, "20260126.data"), (2, "20260126.data"), (3, "20260101.data")],
                                "uid bigint, file_name string")
    spend = spark.createDataFrame([(None, None, 0.0, "20260126"), (5, 2, 1.0, "20260127")],
                                  "cust_uid bigint, cost_uid bigint, agent_consume double, dt string")
    fans = spark.createDataFrame([(None, "20260126")], "cust_uid bigint, dt string")
    got = [r["uid"] for r in R.label_new_users(inq, spend, fans, "20260125").collect()]
    assert got == [1]


def test_unified_orders_drop_invalid_rows(spark):
    spend = spark.createDataFrame(
        [(1, 9, 5.0, 10.0, 1.0, "20251201", "20251201"), (2, None, 0.0, 10.0, 20.0, "20251202", "20251202"),
         (3, None, 0.0, None, 0.0, "20251203", "20251203"), (4, None, 0.0, 1.0, 0.0, "2025-12-04", "20251204"),
         (5, None, 0.0, 1.0, 0.0, "", "20251205"), (6, None, 0.0, 1.0, 0.0, "20251301", "20251206"),
         (7, None, 0.0, 1.0, 0.0, "20251020", "20251020")],
        "cust_uid bigint, cost_uid bigint, agent_consume double, consume double, refund_consume double, "
        "post_date string, dt string")
    fans = spark.createDataFrame([(8, 3.0, "2025-12-07", "20251207"), (None, 3.0, "2025-12-07", "20251207")],
                                 "cust_uid bigint, consume double, post_date string, dt string")
    got = sorted((r["uid"], r["amount"], r["order_date"]) for r in R.unify_orders(spend, fans, "20251101").collect())
    assert got == [(2, -10.0, dt.date(2025, 12, 2)), (8, 3.0, dt.date(2025, 12, 7)), (9, 9.0, dt.date(2025, 12, 1))]
