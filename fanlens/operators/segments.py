"""Lifecycle and value segments: cut-offs, rule labels, clustering, centre naming and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanlens.functions.columns import valid_yyyymmdd
from fanlens.operators.stats import grouped_order_statistics, order_statistics_many
from fanlens.session import written

FEATURE_COLUMNS = ["r_scaled", "log_f", "log_m"]

# Segment and lifecycle per (recency high, frequency high, money high) flags.
# High recency means a long time since the last order.
SEGMENT_NAMES = {
    "000": ("growth_low_value", "growth"),
    "001": ("growth_high_value", "growth"),
    "010": ("peak_low_value", "peak"),
    "011": ("peak_high_value", "peak"),
    "100": ("lapsed_infrequent_small", "lapsed"),
    "101": ("lapsed_infrequent_large", "lapsed"),
    "110": ("lapsed_frequent_small", "lapsed"),
    "111": ("lapsed_frequent_large", "lapsed"),
}

# The same eight names as the daily labelling job writes them, and as the earlier combined job
# wrote them, for exports that must keep the original wording.
SEGMENT_NAMES_DAILY_ZH = {
    "000": ("增长低价值", "增长期"), "001": ("增长高价值", "增长期"),
    "010": ("高峰低价值", "高峰期"), "011": ("高峰高价值", "高峰期"),
    "100": ("流失低频小客户", "流失期"), "101": ("流失低频大客户", "流失期"),
    "110": ("流失高频小客户", "流失期"), "111": ("流失高频大客户", "流失期"),
}
SEGMENT_NAMES_EARLIER_ZH = {
    "000": ("发展低价值", "发展"), "001": ("发展高价值", "发展"),
    "010": ("稳定低价值", "稳定"), "011": ("稳定高价值", "稳定"),
    "100": ("流失低频小客户", "流失"), "101": ("流失低频大客户", "流失"),
    "110": ("流失高频小客户", "流失"), "111": ("流失高频大客户", "流失"),
}

# Scatter-plot colour per cluster id; any other id is grey.
CLUSTER_COLORS = ["red", "yellow", "blue", "green", "black", "orange", "purple", "brown"]


def thresholds(features: DataFrame) -> dict:
    """Daily cut-offs: means of r_scaled and log_f and exact order statistics
    x[n div 2] of r_scaled, x[(n div 4)*3] of log_f and x[n div 2] of log_m (0-based, ties kept;
    not interpolated). Also ``median_log_f`` = x[n div 2] of log_f for the training rule."""
    means = features.agg(F.count(F.lit(1)).alias("users"), F.avg("r_scaled").alias("mean_r"),
                         F.avg("log_f").alias("mean_f")).first()
    stats = order_statistics_many(features, {
        "r_scaled": {"median_r": lambda n: n // 2},
        "log_f": {"q3_f": lambda n: (n // 4) * 3, "median_f": lambda n: n // 2},
        "log_m": {"median_m": lambda n: n // 2}})
    r, f, m = stats["r_scaled"], stats["log_f"], stats["log_m"]
    return {"users": means["users"], "mean_r": means["mean_r"], "median_r": r["median_r"],
            "mean_f": means["mean_f"], "q3_f": f["q3_f"], "median_f": f["median_f"],
            "median_m": m["median_m"]}


def thresholds_frame(spark: SparkSession, t: dict) -> DataFrame:
    schema = T.StructType([T.StructField("users", T.LongType()),
                           *[T.StructField(c, T.DoubleType()) for c in
                             ["mean_r", "median_r", "mean_f", "q3_f", "median_m"]]])
    return spark.createDataFrame([(t["users"], t["mean_r"], t["median_r"], t["mean_f"], t["q3_f"],
                                   t["median_m"])], schema)


def daily_flags(r: Column, f: Column, m: Column, t: dict) -> tuple[Column, Column, Column]:
    """Daily rule: values rounded to 2 places; r against the unrounded mean, f against the
    rounded quartile, m against the rounded median."""
    def lit(x):
        return F.lit(x).cast("double")
    return (F.round(r, 2) >= lit(t["mean_r"]),
            F.round(f, 2) >= F.round(lit(t["q3_f"]), 2),
            F.round(m, 2) >= F.round(lit(t["median_m"]), 2))


def training_flags(r: Column, f: Column, m: Column, t: dict) -> tuple[Column, Column, Column]:
    """Training rule: strict comparisons, no rounding; r and m against x[n div 2], f against
    the mean."""
    def lit(x):
        return F.lit(x).cast("double")
    return r > lit(t["median_r"]), f > lit(t["mean_f"]), m > lit(t["median_m"])


def segment_columns(r_high: Column, f_high: Column, m_high: Column,
                    names: dict | None = None) -> tuple[Column, Column]:
    """(segment, lifecycle) from three flags, as an in-expression map lookup."""
    names = names or SEGMENT_NAMES
    key = F.concat(r_high.cast("int").cast("string"), f_high.cast("int").cast("string"),
                   m_high.cast("int").cast("string"))
    seg = F.create_map(*[x for k, (s, _) in names.items() for x in (F.lit(k), F.lit(s))])
    life = F.create_map(*[x for k, (_, lc) in names.items() for x in (F.lit(k), F.lit(lc))])
    return (F.coalesce(F.element_at(seg, key), F.lit("unknown")),
            F.coalesce(F.element_at(life, key), F.lit("unknown")))


def value_score(weights: tuple[float, float, float] = (1.0, 1.0, 5.0)) -> Column:
    """score = w_r*r_scaled + w_f*log_f + w_m*log_m (staler users score higher)."""
    wr, wf, wm = weights
    return F.lit(wr) * F.col("r_scaled") + F.lit(wf) * F.col("log_f") + F.lit(wm) * F.col("log_m")


def rule_labels(features: DataFrame, t: dict, weights=(1.0, 1.0, 5.0)) -> DataFrame:
    """Each user named from their own features against the daily cut-offs."""
    seg, life = segment_columns(*daily_flags(F.col("r_scaled"), F.col("log_f"), F.col("log_m"), t))
    return features.select("uid", seg.alias("segment"), life.alias("lifecycle"),
                           value_score(weights).alias("score"))


def daily_segment_sizes(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``day, segment, lifecycle, users, lifecycle_users`` for every day from ``first`` to ``last`` and every
    segment. A day's users are scaled and named from the report rows before that day alone.

    ``orders`` are ``uid, amount, order_date, dt``. They are added up per user and labelling day from which
    they count, and only these sums are repeated for the days after it."""
    spark = orders.sparkSession
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    counts_from = F.greatest(F.date_add(valid_yyyymmdd("dt"), 1), F.lit(first))
    sums = (orders.groupBy("uid", counts_from.alias("from"))
            .agg(F.max("order_date").alias("latest"), F.count(F.lit(1)).alias("f"), F.sum("amount").alias("m"))
            .where(F.col("from") <= F.lit(last)))
    per_day = (sums.withColumn("day", F.explode(F.sequence("from", F.lit(last)))).groupBy("day", "uid")
               .agg(F.max("latest").alias("latest"), F.sum("f").alias("f"), F.sum("m").cast("double").alias("m")).where("m >= 1")
               .select("day", "uid", F.datediff("day", "latest").alias("r"), F.log2(F.col("f").cast("double")).alias("log_f"),
                       F.log10("m").alias("log_m")))
    users = written(per_day, "users_by_day")
    bounds = users.groupBy("day").agg(F.min("r").alias("lo"), F.max("r").alias("hi"))
    scaled = users.join(F.broadcast(bounds), "day").withColumn(
        "r_scaled", F.when(F.col("hi") == F.col("lo"), 0.0).otherwise(5.0 * (F.col("r") - F.col("lo")) / (F.col("hi") - F.col("lo"))))
    means = scaled.groupBy("day").agg(F.avg("r_scaled").alias("mean_r"))
    values = users.select(F.inline(F.array(
        *[F.struct(F.concat(F.lit(c), F.col("day").cast("string")).alias("group"), F.col(c).alias("value")) for c in ("log_f", "log_m")])))
    stats = grouped_order_statistics(values, {
        **{f"log_f{d}": {"x": lambda n: (n // 4) * 3} for d in days}, **{f"log_m{d}": {"x": lambda n: n // 2} for d in days}})
    cuts = spark.createDataFrame([(d, stats[f"log_f{d}"].get("x"), stats[f"log_m{d}"].get("x")) for d in days],
                                 "day date, q3_f double, median_m double")
    limits = {c: F.col(c) for c in ("mean_r", "q3_f", "median_m")}
    segment, _ = segment_columns(*daily_flags(F.col("r_scaled"), F.col("log_f"), F.col("log_m"), limits))
    # Both sides have a row a day.
    sizes = (scaled.join(F.broadcast(means.join(cuts, "day")), "day").groupBy("day", segment.alias("segment"))
             .agg(F.count(F.lit(1)).alias("users")))
    every = spark.createDataFrame([(d, s, c) for d in days for s, c in SEGMENT_NAMES.values()], "day date, segment string, lifecycle string")
    return (every.join(sizes, ["day", "segment"], "left").na.fill(0, ["users"])
            .withColumn("lifecycle_users", F.sum("users").over(Window.partitionBy("day", "lifecycle"))))


# --- clustering -------------------------------------------------------------------------------

def feature_points(features: DataFrame) -> DataFrame:
    """Distinct ``[r_scaled, log_f, log_m]`` rows as a ``features`` vector column."""
    from pyspark.ml.feature import VectorAssembler

    pts = features.select(*FEATURE_COLUMNS).distinct()
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(pts)


def user_vectors(features: DataFrame) -> DataFrame:
    """Every user with its feature vector (for assigning users to clusters)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(features)


def fit_bisecting(points: DataFrame, k: int = 8, max_iter: int = 20, seed: int = 17):
    """Divisive (bisecting) k-means on the ``features`` column."""
    from pyspark.ml.clustering import BisectingKMeans

    return BisectingKMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features",
                           predictionCol="cluster").fit(points)


def fit_kmeans(points: DataFrame, k: int = 8, max_iter: int = 500, seed: int = 17):
    """Euclidean k-means on the ``features`` column."""
    from pyspark.ml.clustering import KMeans

    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features",
                  predictionCol="cluster").fit(points)


def save_model(model, archive_path: str | None, current_path: str) -> str:
    """Save an archive copy (a second save on the same day goes to ``<archive_path>-2``, ...) and replace
    the working copy. Returns the working copy's folder."""
    from pyspark.sql import SparkSession

    from fanlens.sources.outputs import path_exists, replace_folder

    spark = SparkSession.getActiveSession()
    if archive_path:
        saved, n = archive_path, 1
        while path_exists(spark, saved):
            n += 1
            saved = f"{archive_path}-{n}"
        model.write().save(saved)
    return replace_folder(spark, current_path, model.write().save)


def load_model(path: str):
    """Load a saved bisecting or plain k-means model; its metadata says which one it is."""
    from pyspark.ml.util import DefaultParamsReader

    return DefaultParamsReader.loadParamsInstance(path, SparkSession.getActiveSession())


def cluster_centers(model, spark: SparkSession) -> DataFrame:
    """The model's centres as ``cluster, center_r, center_f, center_m`` (k rows)."""
    rows = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, center_r double, center_f double, center_m double")


def assign_clusters(model, df: DataFrame) -> DataFrame:
    """Adds ``cluster`` (the model's own assignment; for the bisecting model this descends the
    cluster tree, which is not always the nearest centre)."""
    has_vec = "features" in df.columns
    src = df if has_vec else user_vectors(df)
    out = model.setPredictionCol("cluster").transform(src)
    out = out.withColumn("cluster", F.col("cluster").cast("int"))
    return out if has_vec else out.drop("features")


def with_centers(assigned: DataFrame, centers: DataFrame) -> DataFrame:
    """Join each row to its centre. The centre table has one row per cluster (k rows), so it is
    broadcast."""
    return assigned.join(F.broadcast(centers), "cluster")


def squared_distance(a: list[Column], b: list[Column]) -> Column:
    acc = None
    for x, y in zip(a, b):
        term = (x - y) * (x - y)
        acc = term if acc is None else acc + term
    return acc



def cluster_report(model, points: DataFrame) -> DataFrame:
    """Per non-empty cluster: size, centre and the total cost (same on every row)."""
    spark = points.sparkSession
    centers = cluster_centers(model, spark)
    from pyspark.ml.functions import vector_to_array

    coords = {c: F.element_at(vector_to_array("features"), i + 1)
              for i, c in enumerate(FEATURE_COLUMNS)}
    assigned = with_centers(assign_clusters(model, points.withColumns(coords)), centers)
    d = squared_distance([F.col(c) for c in FEATURE_COLUMNS],
                         [F.col("center_r"), F.col("center_f"), F.col("center_m")])
    per = assigned.groupBy("cluster", "center_r", "center_f", "center_m").agg(
        F.count(F.lit(1)).alias("users"), F.sum(d).alias("_cost"))
    total = per.select(F.sum("_cost")).scalar()
    return per.select("cluster", "users", "center_r", "center_f", "center_m",
                      total.alias("wssse"))


def center_labels(centers: DataFrame, t: dict, names: dict | None = None) -> DataFrame:
    """Name each centre under the daily rule: ``cluster, center_*, segment, lifecycle``."""
    seg, life = segment_columns(*daily_flags(F.col("center_r"), F.col("center_f"),
                                             F.col("center_m"), t), names)
    return centers.select("*", seg.alias("segment"), life.alias("lifecycle"))


def label_with_model(model, features: DataFrame, t: dict, weights=(1.0, 1.0, 5.0),
                     names: dict | None = None) -> DataFrame:
    """Every user takes the segment of its cluster's centre; score from its own features."""
    spark = features.sparkSession
    named = center_labels(cluster_centers(model, spark), t, names)
    assigned = assign_clusters(model, features)
    return (assigned.join(F.broadcast(named), "cluster")
            .select("uid", "cluster", "center_r", "center_f", "center_m", "segment", "lifecycle",
                    value_score(weights).alias("score"), "r_scaled", "log_f", "log_m"))


def color_of(cluster: Column) -> Column:
    colors = F.array(*[F.lit(c) for c in CLUSTER_COLORS])
    return F.coalesce(F.when((cluster >= 0) & (cluster < len(CLUSTER_COLORS)),
                             F.element_at(colors, cluster + 1)), F.lit("grey"))



def split_train_test(df: DataFrame, weights=(0.7, 0.3), seed: int = 17, key: str | None = None):
    """Random holdout. With ``key`` the split is a hash of that column, so a row lands on the
    same side whatever the partitioning or run."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    cut = weights[0] / sum(weights)
    return df.where(u < cut), df.where(u >= cut)


def fit_segment_tree(train: DataFrame, impurity: str = "entropy", max_depth: int = 3, max_bins: int = 32,
                     seed: int = 17):
    """Classification tree on continuous features (``label``, ``features``) explaining clusters."""
    from pyspark.ml.classification import DecisionTreeClassifier

    return DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(train)


def tree_error(model, test: DataFrame) -> DataFrame:
    """``rows, errors, error_rate`` of a tree on held-out labelled points."""
    pred = model.transform(test)
    return pred.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("prediction") != F.col("label")).alias("errors")).select(
        "rows", "errors", F.try_divide(F.col("errors").cast("double"), F.col("rows")).alias("error_rate"))


def tree_rules(model) -> list[str]:
    """The learned splits and leaf predictions, one line per node."""
    return model.toDebugString.splitlines()
