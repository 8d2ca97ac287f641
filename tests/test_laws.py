"""Laws of the jobs whose output is not fixed (estimates, fitted models, writers), at sf0.01."""

import math

import pytest
from pyspark.sql import functions as F

from fanlens.plans import audience_jobs, conversion_jobs, rfm_jobs, segment_jobs
from fanlens.plans.sql import reference_sql
from tests.oracle import duck


def test_approx_follower_counts_within_bound(spark, sf001):
    est = {(r["dt"], r["account"]): r["followers"] for r in audience_jobs.approx_follower_counts(spark, sf001).collect()}
    exact = duck(sf001, "SELECT dt, atten_uid AS account, count(DISTINCT fans_uid) AS n FROM follows GROUP BY ALL")
    assert len(est) == len(exact)
    for rec in exact.itertuples():
        assert abs(est[(rec.dt, rec.account)] - rec.n) <= 0.05 * rec.n


def test_approx_daily_inquirers_within_bound(spark, sf001):
    est = {r["day"]: (r["inquirers"], r["rows"]) for r in conversion_jobs.approx_daily_inquirers(spark, sf001).collect()}
    exact = duck(sf001, reference_sql("approx_daily_inquirers"))
    assert len(est) == len(exact)
    for rec in exact.itertuples():
        got = est[rec.day.date() if hasattr(rec.day, "date") else rec.day]
        assert abs(got[0] - rec.inquirers) <= 0.05 * rec.inquirers and got[1] == rec.rows


def test_approx_top_tags_within_bound(spark, sf001):
    got = audience_jobs.approx_top_tags(spark, sf001).orderBy("rank").collect()
    exact = duck(sf001, """
        WITH e AS (SELECT DISTINCT uid, tag FROM (
            SELECT uid, substr(x, 1, strpos(x, ':') - 1) AS tag, substr(x, strpos(x, ':') + 1) AS s
            FROM (SELECT uid, unnest(string_split(tags, ',')) AS x FROM (SELECT DISTINCT uid, tags FROM user_tags WHERE dt = 'working')))
          WHERE regexp_full_match(s, '[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL)
        SELECT tag, count(*) AS users FROM e GROUP BY tag ORDER BY users DESC, tag""")
    n_users = duck(sf001, "SELECT count(DISTINCT uid) AS n FROM user_tags WHERE dt = 'working'").n[0]
    margin = 0.001 * n_users
    counts = dict(zip(exact.tag, exact.users))
    assert len(got) == min(100, len(counts)) and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert all(abs(r["users"] - counts[r["tag"]]) <= margin for r in got)
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    must = {t for t, c in counts.items() if c > hundredth + 2 * margin}
    assert must <= {r["tag"] for r in got}


def test_quantile_buckets_split_at_their_ranks(spark, sf001):
    """The smallest value of bucket b of n has a rank within the relative error (0.1) of b / n; ties share a range of ranks."""
    df = rfm_jobs.quantile_rfm_scores(spark, sf001).toPandas()
    for col, n in (("r", 5), ("m", 5)):
        least = df.groupby(f"{col}_bucket")[col].min()
        assert list(least.index) == list(range(n))
        for b in range(1, n):
            assert (df[col] < least[b]).mean() - 0.1 <= b / n <= (df[col] <= least[b]).mean() + 0.1


def test_quantile_buckets_are_monotone(spark, sf001):
    df = rfm_jobs.quantile_rfm_scores(spark, sf001).toPandas()
    assert len(df) == df.uid.nunique()
    for col, k in (("r", 5), ("f", 3), ("m", 5)):
        s = df.sort_values(col)
        b = s[f"{col}_bucket"].to_numpy()
        assert (b[1:] >= b[:-1]).all() and b.min() >= 0 and b.max() <= k - 1
        assert (s.groupby(col)[f"{col}_bucket"].nunique() == 1).all()


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


def test_train_segment_model_laws(spark, sf001, model_dir):
    rep = segment_jobs.train_segment_model(spark, sf001, run_day="20260201", out_dir=model_dir).toPandas()
    feats = rfm_jobs.monthly_features(spark, sf001).toPandas()
    pts = feats[["r_scaled", "log_f", "log_m"]].drop_duplicates()
    assert len(rep) <= 8 and rep.users.sum() == len(pts) and rep.wssse.nunique() == 1
    total_ss = ((pts - pts.mean()) ** 2).to_numpy().sum()
    assert 0 <= rep.wssse[0] <= total_ss + 1e-6
    from fanlens.operators import segments as S
    m1 = S.load_model(f"{model_dir}/current")
    m2 = S.load_model(f"{model_dir}/archive/20260201")
    vec = S.feature_points(spark.createDataFrame(pts))
    a = m1.transform(vec).select("features", F.col("cluster").alias("c1"))
    b = m2.transform(vec).select("features", F.col("cluster").alias("c2"))
    assert a.join(b, "features").where("c1 != c2").count() == 0
    assigned = S.assign_clusters(m1, vec)
    sizes = assigned.groupBy("cluster").count().toPandas().set_index("cluster")["count"].to_dict()
    assert sizes == rep.set_index("cluster").users.to_dict()


def test_daily_labels_follow_centres(spark, sf001, model_dir, tmp_path):
    labels = segment_jobs.daily_segment_labels(spark, sf001, run_day="20260201", model_out_dir=model_dir,
                                               out_dir=str(tmp_path / "daily")).toPandas()
    assert labels.uid.is_unique
    per = labels.groupby("cluster")[["segment", "lifecycle", "center_r"]].nunique()
    assert (per == 1).all().all()
    assert ((labels.score - (labels.r_scaled + labels.log_f + 5 * labels.log_m)).abs() < 1e-9).all()
    assert set(labels.lifecycle) <= {"growth", "peak", "lapsed"}


def test_k_sweep_and_tree(spark, sf001):
    sweep = segment_jobs.segment_k_sweep(spark, sf001).toPandas()
    assert len(sweep) == 14 and (sweep.clusters <= sweep.k).all() and (sweep.wssse >= 0).all()
    tree = segment_jobs.segment_tree_explainer(spark, sf001).first()
    points = segment_jobs.cluster_libsvm_export(spark, sf001).count()
    assert tree["errors"] <= tree["rows"] and abs(tree["rows"] - 0.3 * points) < 0.1 * points


def test_libsvm_export_round_trip(spark, sf001):
    back = segment_jobs.cluster_libsvm_export(spark, sf001).toPandas()
    feats = rfm_jobs.monthly_features(spark, sf001).toPandas()
    pts = sorted(map(tuple, feats[["r_scaled", "log_f", "log_m"]].drop_duplicates().to_numpy().round(9)))
    got = sorted(tuple(round(x, 9) for x in f) for f in back.features)
    assert got == pts and back.label.between(0, 7).all()


def test_segment_label_audit_lists_orders(spark, sf001):
    rows = segment_jobs.segment_label_audit(spark, sf001).collect()
    assert len(rows) == 10 and all(r["orders"] is not None for r in rows)
    for r in rows:
        keys = [(o["order_date"], o["amount"]) for o in r["orders"]]
        assert keys == sorted(keys)


def test_current_labels_rerun_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "cur")
    first = rfm_jobs.current_user_labels(spark, sf001, out_dir=out).toPandas().sort_values("uid").reset_index(drop=True)
    second = rfm_jobs.current_user_labels(spark, sf001, out_dir=out).toPandas().sort_values("uid").reset_index(drop=True)
    assert first.equals(second) and first.uid.is_unique


def test_incremental_merge_resumes(spark, sf001, tmp_path):
    out = str(tmp_path / "inc")
    step = rfm_jobs.incremental_rfm_merge(spark, sf001, partitions_per_merge=40, max_merges=1, out_dir=out)
    full = rfm_jobs.incremental_rfm_merge(spark, sf001, out_dir=out).toPandas().sort_values("uid").reset_index(drop=True)
    again = rfm_jobs.incremental_rfm_merge(spark, sf001, out_dir=out).toPandas().sort_values("uid").reset_index(drop=True)
    expected = duck(sf001, reference_sql("incremental_rfm_merge")).sort_values("uid").reset_index(drop=True)
    assert step.count() > 0 and len(full) == len(expected) and full.equals(again)
    assert (full.f.to_numpy() == expected.f.to_numpy()).all()
    assert abs(full.m - expected.m).max() < 1e-6


def test_days_do_not_depend_on_session_time_zone(spark, sf001, tmp_path):
    from tests.oracle import assert_same
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(rfm_jobs.order_log_rfm_features(spark, sf001, out_dir=str(tmp_path / "o")),
                    duck(sf001, reference_sql("order_log_rfm_features")), ["uid"])
        assert_same(conversion_jobs.inquiry_file_days(spark, sf001, out_dir=str(tmp_path / "i")),
                    duck(sf001, reference_sql("inquiry_file_days")), None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_incremental_state_is_kept_per_starting_day(spark, sf001, out_dir):
    rfm_jobs.incremental_rfm_merge(spark, sf001, since="20251101", out_dir=out_dir)
    later = rfm_jobs.incremental_rfm_merge(spark, sf001, since="20260115", out_dir=out_dir).count()
    assert later == rfm_jobs.incremental_rfm_merge(spark, sf001, since="20260115", out_dir=f"{out_dir}-fresh").count()
