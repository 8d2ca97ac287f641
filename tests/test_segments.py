"""Segment jobs checked against values recomputed from their own inputs."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from fanlens.operators import segments
from fanlens.operators.segments import CLUSTER_COLORS, SEGMENT_NAMES
from fanlens.plans import rfm_jobs, segment_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def users(spark, small):
    return rfm_jobs.monthly_features(spark, small).toPandas().set_index("uid").sort_index()


def test_kmeans_report_counts_nearest_centres_and_flags_them(spark, small, users):
    report = segment_jobs.kmeans_segment_report(spark, small).toPandas().sort_values("cluster")
    points = users[["r_scaled", "log_f", "log_m"]].drop_duplicates().to_numpy()
    centres = report[["center_r", "center_f", "center_m"]].to_numpy()
    distances = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert np.bincount(distances.argmin(axis=1), minlength=len(centres)).tolist() == report.users.tolist()
    assert np.allclose(report.wssse, distances.min(axis=1).sum())
    middle = len(users) // 2
    assert (report.r_high == (report.center_r > np.sort(users.r_scaled)[middle])).all()
    assert (report.f_high == (report.center_f > users.log_f.mean())).all()
    assert (report.m_high == (report.center_m > np.sort(users.log_m)[middle])).all()


def test_training_labels_name_clusters_and_weigh_scores(spark, small, users, out_dir):
    labels = segment_jobs.train_and_label_segments(spark, small, out_dir=out_dir).toPandas().set_index("uid").sort_index()
    assert labels.index.tolist() == users.index.tolist()
    assert np.allclose(labels.score, users.r_scaled + 2 * users.log_f + users.log_m)
    assert (labels.groupby("cluster")[["center_r", "center_f", "center_m", "segment", "lifecycle"]].nunique() == 1).all(axis=None)


def test_audit_lists_every_order_of_the_first_users(spark, small, users):
    audit = segment_jobs.bisecting_segment_audit(spark, small, n=20).toPandas()
    orders = rfm_jobs.report_orders(spark, small).toPandas()
    first = users.index[:20]
    want = orders[orders.uid.isin(first)]
    columns = ["uid", "order_date", "amount"]
    assert sorted(map(tuple, audit[columns].to_numpy())) == sorted(map(tuple, want[columns].to_numpy()))
    assert audit[["cluster", "uid", "order_date"]].apply(tuple, axis=1).is_monotonic_increasing


def test_sample_export_has_features_and_cluster_colours(spark, small, users, out_dir):
    sample = segment_jobs.cluster_sample_export(spark, small, n=30, model_out_dir=out_dir).toPandas().set_index("uid").sort_index()
    assert np.allclose(sample[["x", "y", "z"]], users[["r_scaled", "log_f", "log_m"]].iloc[:30])
    assert sample.index.tolist() == users.index[:30].tolist()
    assert sample.color.tolist() == [CLUSTER_COLORS[c] for c in sample.cluster]


def test_refresh_holds_buyers_and_entry_users(spark, small, users, out_dir):
    current = segment_jobs.rfm_segment_refresh(spark, small, out_dir=out_dir).toPandas().set_index("uid")
    daily = spark.read.parquet(f"{out_dir}/daily/table").toPandas().set_index("uid")
    entry = set(rfm_jobs.new_user_labels(spark, small, out_dir=f"{out_dir}/new").toPandas().uid)
    assert current.index.is_unique and set(current.index) == set(users.index) | entry
    assert (current.loc[daily.index, "segment"] == daily.segment).all()
    assert (current.loc[sorted(entry - set(users.index)), "segment"] == "entry").all()


def test_sweep_costs_are_those_of_its_models(spark, small, users, monkeypatch):
    models = {}
    for algorithm in ("kmeans", "bisecting"):
        def fit(points, k, *args, name=algorithm, real=getattr(segments, f"fit_{algorithm}")):
            return models.setdefault((name, k), real(points, k, *args))
        monkeypatch.setattr(segments, f"fit_{algorithm}", fit)
    sweep = segment_jobs.segment_k_sweep(spark, small, kmeans_ks=[3, 5], bisecting_ks=[4]).collect()
    assert [(r.algorithm, r.k) for r in sweep] == [("kmeans", 3), ("kmeans", 5), ("bisecting", 4)]
    points = users[["r_scaled", "log_f", "log_m"]].drop_duplicates().to_numpy()
    for row in sweep:
        model = models[row.algorithm, row.k]
        own = np.array([model.predict(Vectors.dense(p)) for p in points])
        centres = np.array(model.clusterCenters())
        assert row.clusters == len(set(own))
        assert np.isclose(row.wssse, ((points - centres[own]) ** 2).sum())


def test_daily_labels_name_centres_by_the_cut_offs(spark, small, users, out_dir):
    labels = segment_jobs.daily_segment_labels(spark, small, model_out_dir=f"{out_dir}/model", out_dir=f"{out_dir}/daily").toPandas()
    assert sorted(labels.uid) == users.index.tolist()
    n = len(users)
    cuts = {"r": users.r_scaled.mean(), "f": round(np.sort(users.log_f)[n // 4 * 3], 2), "m": round(np.sort(users.log_m)[n // 2], 2)}
    for row in labels.drop_duplicates("cluster").itertuples():
        high = "".join(str(int(round(getattr(row, f"center_{c}"), 2) >= cuts[c])) for c in "rfm")
        assert (row.segment, row.lifecycle) == SEGMENT_NAMES[high]
    model = segments.load_model(f"{out_dir}/model/current")
    centres = np.array(model.clusterCenters())[labels.cluster]
    assert np.allclose(labels[["center_r", "center_f", "center_m"]], centres)
    assert [model.predict(Vectors.dense(p)) for p in labels[["r_scaled", "log_f", "log_m"]].to_numpy()] == labels.cluster.tolist()


def test_label_audit_nests_every_order_of_each_user(spark, small, users, out_dir):
    audit = segment_jobs.segment_label_audit(spark, small, model_out_dir=out_dir).collect()
    orders = rfm_jobs.report_orders(spark, small, None).toPandas()
    assert sorted(r.uid for r in audit) == users.index[:10].tolist()
    for row in audit:
        own = orders[orders.uid == row.uid]
        assert [tuple(o) for o in row.orders] == sorted(zip(own.order_date, own.amount))


def test_tree_error_counts_wrong_predictions(spark):
    rows = [(float(x > 4), Vectors.dense(float(x), 0.0, 0.0)) for x in range(10)]
    points = spark.createDataFrame(rows, ["label", "features"])
    tree = segments.fit_segment_tree(points)
    held = spark.createDataFrame([(1.0, Vectors.dense(9.0, 0.0, 0.0)), (1.0, Vectors.dense(1.0, 0.0, 0.0)),
                                  (0.0, Vectors.dense(0.0, 0.0, 0.0)), (2.0, Vectors.dense(8.0, 0.0, 0.0))], ["label", "features"])
    assert tuple(segments.tree_error(tree, held).first()) == (4, 2, 0.5)
    assert tuple(segments.tree_error(tree, held.limit(0)).first()) == (0, 0, None)
    rules = "\n".join(segments.tree_rules(tree))
    assert "feature 0 <= 4.5" in rules and "Predict: 0.0" in rules and "Predict: 1.0" in rules
