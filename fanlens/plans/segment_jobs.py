"""Segmentation jobs: monthly model training, daily labelling with the saved model, plain
k-means report, elbow sweep, audits, exports for plotting and a tree that explains clusters.

Models are fitted with ``pyspark.ml`` on the distinct feature points; the points are
checkpointed first because every fit iterates over them."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.operators import segments as S
from fanlens.operators.stats import feature_summary
from fanlens.plans.rfm_jobs import AS_OF, NEW_USER_SINCE, SINCE, day_labels, merge_labels, \
    monthly_features, report_orders
from fanlens.session import ensure_checkpoint_dir, job_dir, save_table
from fanlens.sources.tables import read_table
from fanlens.sources.text import read_libsvm, write_delimited, write_libsvm
from fanlens.sources.outputs import path_exists, write_text_file

SEED = 17
FITS_AT_ONCE = 4


def _today(run_day):
    return run_day or _dt.date.today().strftime("%Y%m%d")


def _points(feats: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(feats.sparkSession)
    return S.feature_points(feats).checkpoint(eager=True)


def model_dir(spark: SparkSession, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """Folder of the monthly model job (``current`` = working copy, ``archive/<day>``)."""
    return job_dir(spark, "train_segment_model", out_dir, data_dir)


def train_segment_model(spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 20,
                        seed: int = SEED, since: str = SINCE, as_of: str = AS_OF,
                        run_day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Monthly training: bisecting k-means on the distinct feature points; saves a dated archive
    copy and replaces the working copy; reports size, centre and total cost per cluster as
    assigned by the saved model, and prints sizes by cluster id descending."""
    root = model_dir(spark, out_dir, data_dir)
    points = _points(monthly_features(spark, data_dir, since, as_of))
    model = S.fit_bisecting(points, k, max_iter, seed)
    S.save_model(model, f"{root}/archive/{_today(run_day)}", f"{root}/current")
    saved = S.load_model(f"{root}/current")
    report = save_table(S.cluster_report(saved, points), f"{root}/report")
    for row in report.select("cluster", "users").orderBy(F.col("cluster").desc()).collect():
        print(f"cluster {row['cluster']}: {row['users']} users")
    return report


def working_model(spark: SparkSession, data_dir: str, since: str, as_of: str, out_dir: str | None = None):
    """Load the working model. When none has been saved, train it first on the caller's days."""
    root = model_dir(spark, out_dir, data_dir)
    if not path_exists(spark, f"{root}/current"):
        train_segment_model(spark, data_dir, since=since, as_of=as_of, out_dir=out_dir)
    return S.load_model(f"{root}/current")


def daily_segment_labels(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF,
                         run_day: str | None = None, model_out_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Daily job: every buyer takes the segment of its cluster centre (named against today's
    cut-offs) and a value score; writes space-separated lines to a dated folder."""
    feats = monthly_features(spark, data_dir, since, as_of)
    model = working_model(spark, data_dir, since, as_of, model_out_dir)
    t = S.thresholds(feats)
    for row in feature_summary(feats, ["r", "f", "m", "log_f", "log_m", "r_scaled"]).collect():
        print(row.asDict())
    root = job_dir(spark, "daily_segment_labels", out_dir, data_dir)
    labels = save_table(S.label_with_model(model, feats, t, (1.0, 1.0, 5.0)), f"{root}/table")
    write_delimited(labels, f"{root}/lines", sep=" ", run_date=_today(run_day))
    return labels


def train_and_label_segments(spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 20,
                             seed: int = SEED, since: str = SINCE, as_of: str = AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Earlier combined job: fit the bisecting model in this run and label users with the
    earlier score weights (1, 2, 1); written to a folder."""
    feats = monthly_features(spark, data_dir, since, as_of)
    model = S.fit_bisecting(_points(feats), k, max_iter, seed)
    labels = S.label_with_model(model, feats, S.thresholds(feats), (1.0, 2.0, 1.0)).select(
        "uid", "cluster", "center_r", "center_f", "center_m", "segment", "lifecycle", "score")
    return save_table(labels, f"{job_dir(spark, 'train_and_label_segments', out_dir, data_dir)}/table")


def kmeans_segment_report(spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 500,
                          seed: int = SEED, since: str = SINCE, as_of: str = AS_OF) -> DataFrame:
    """Plain k-means: size, centre, training-rule flags and total cost per cluster."""
    feats = monthly_features(spark, data_dir, since, as_of)
    points = _points(feats)
    model = S.fit_kmeans(points, k, max_iter, seed)
    t = S.thresholds(feats)
    rep = S.cluster_report(model, points)
    rh, fh, mh = S.training_flags(F.col("center_r"), F.col("center_f"), F.col("center_m"), t)
    out = rep.select("cluster", "users", "center_r", "center_f", "center_m", rh.alias("r_high"),
                     fh.alias("f_high"), mh.alias("m_high"), "wssse")
    for row in out.select("cluster", "users").orderBy(F.col("cluster").desc()).collect():
        print(f"cluster {row['cluster']}: {row['users']} users")
    return out


def segment_k_sweep(spark: SparkSession, data_dir: str, kmeans_ks=range(3, 9), bisecting_ks=range(3, 11),
                    max_iter: int = 20, seed: int = SEED, since: str = SINCE, as_of: str = AS_OF) -> DataFrame:
    """Elbow curve: non-empty clusters and total cost for each k and both algorithms.

    The fits are many small jobs in a row, so ``FITS_AT_ONCE`` of them run side by side, each in a scheduler
    pool of its own: with ``spark.scheduler.mode`` FAIR they share the cluster evenly."""
    points = _points(monthly_features(spark, data_dir, since, as_of))

    def fitted(algorithm: str, k: int) -> tuple:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"{algorithm}-{k}")
        fit = S.fit_kmeans if algorithm == "kmeans" else S.fit_bisecting
        report = S.cluster_report(fit(points, k, max_iter, seed), points)
        clusters, wssse = report.agg(F.count(F.lit(1)), F.max("wssse")).first()
        return algorithm, int(k), int(clusters), float(wssse or 0.0)

    wanted = [("kmeans", k) for k in kmeans_ks] + [("bisecting", k) for k in bisecting_ks]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(fitted), *w) for w in wanted]
        rows = [fit.result() for fit in started]
    return spark.createDataFrame(rows, "algorithm string, k int, clusters int, wssse double")


def _smallest_users(feats: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the smallest ids (a distributed top-n; the limit is the sample)."""
    return feats.orderBy("uid").limit(n)


def bisecting_segment_audit(spark: SparkSession, data_dir: str, n: int = 200, k: int = 8,
                            max_iter: int = 20, seed: int = SEED, since: str = SINCE,
                            as_of: str = AS_OF) -> DataFrame:
    """The raw orders of the ``n`` smallest-id buyers beside their fitted cluster and segment,
    sorted by cluster, user and day."""
    feats = monthly_features(spark, data_dir, since, as_of)
    model = S.fit_bisecting(_points(feats), k, max_iter, seed)
    labels = S.label_with_model(model, _smallest_users(feats, n), S.thresholds(feats), (1.0, 2.0, 1.0))
    orders = report_orders(spark, data_dir, since)
    return (labels.select("uid", "cluster", "segment").join(orders, "uid")
            .select("uid", "cluster", "segment", "order_date", "amount")
            .orderBy("cluster", "uid", "order_date", "amount"))


def segment_label_audit(spark: SparkSession, data_dir: str, n: int = 10, since: str = SINCE,
                        as_of: str = AS_OF, model_out_dir: str | None = None) -> DataFrame:
    """Label the ``n`` smallest-id buyers with the saved model and list each one's orders from
    both reports (any partition), keeping users without orders."""
    feats = monthly_features(spark, data_dir, since, as_of)
    model = working_model(spark, data_dir, since, as_of, model_out_dir)
    sample = S.assign_clusters(model, _smallest_users(feats, n)).select("uid", "cluster")
    orders = report_orders(spark, data_dir, None).join(sample.select("uid"), "uid", "left_semi")
    lists = orders.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("order_date", "amount"))).alias("orders"))
    empty = F.array().cast("array<struct<order_date:date,amount:double>>")
    return sample.join(lists, "uid", "left").select("uid", "cluster", F.coalesce("orders", empty).alias("orders"))


def cluster_sample_export(spark: SparkSession, data_dir: str, n: int = 100, since: str = SINCE,
                          as_of: str = AS_OF, model_out_dir: str | None = None) -> DataFrame:
    """The ``n`` smallest-id buyers as 3-D points with cluster and a colour per cluster."""
    feats = monthly_features(spark, data_dir, since, as_of)
    model = working_model(spark, data_dir, since, as_of, model_out_dir)
    assigned = S.assign_clusters(model, _smallest_users(feats, n))
    return assigned.select("uid", F.col("r_scaled").alias("x"), F.col("log_f").alias("y"),
                           F.col("log_m").alias("z"), "cluster", S.color_of(F.col("cluster")).alias("color"))


def _labelled_points(spark, data_dir, since, as_of, model_out_dir, out_dir):
    feats = monthly_features(spark, data_dir, since, as_of)
    model = working_model(spark, data_dir, since, as_of, model_out_dir)
    assigned = S.assign_clusters(model, _points(feats))
    path = f"{job_dir(spark, 'cluster_libsvm_export', out_dir, data_dir)}/points"
    return write_libsvm(assigned.select(F.col("cluster").cast("double").alias("label"), "features"), path)


def cluster_libsvm_export(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF,
                          model_out_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every distinct feature point labelled with its cluster, written as LIBSVM (indexes 1-3)
    and returned as read back."""
    from pyspark.ml.functions import vector_to_array

    written = _labelled_points(spark, data_dir, since, as_of, model_out_dir, out_dir)
    back = read_libsvm(spark, written, 3)
    return back.select("label", vector_to_array("features").alias("features"))


def segment_tree_explainer(spark: SparkSession, data_dir: str, seed: int = SEED, max_depth: int = 3,
                           max_bins: int = 32, since: str = SINCE, as_of: str = AS_OF,
                           model_out_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Explain clusters with a shallow entropy tree on a 70/30 split of the labelled points;
    reports holdout rows, errors and error rate, and writes the tree's rules."""
    root = job_dir(spark, "segment_tree_explainer", out_dir, data_dir)
    written = _labelled_points(spark, data_dir, since, as_of, model_out_dir, f"{root}/input")
    points = read_libsvm(spark, written, 3)
    train, test = S.split_train_test(points, (0.7, 0.3), seed)
    tree = S.fit_segment_tree(train, "entropy", max_depth, max_bins, seed)
    write_text_file(spark, f"{root}/rules", S.tree_rules(tree))
    return S.tree_error(tree, test)


def rfm_segment_refresh(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF,
                        new_since: str = NEW_USER_SINCE, run_day: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """End to end: reports -> features -> monthly model (saved) -> daily labels with the saved
    model -> merged with entry-stage users into the current label table."""
    from fanlens.operators.rfm import label_new_users

    root = job_dir(spark, "rfm_segment_refresh", out_dir, data_dir)
    train_segment_model(spark, data_dir, since=since, as_of=as_of, run_day=run_day, out_dir=f"{root}/model")
    labels = daily_segment_labels(spark, data_dir, since, as_of, run_day, model_out_dir=f"{root}/model",
                                  out_dir=f"{root}/daily")
    new = label_new_users(read_table(spark, data_dir, "inquiries"), read_table(spark, data_dir, "spend_report"),
                          read_table(spark, data_dir, "fans_report"), new_since)
    return merge_labels(day_labels(labels, new), f"{root}/current", as_of)
