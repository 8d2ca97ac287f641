"""Audience profiles from follower edges and interest tags, and advertiser-influencer matching.

Scale notes. Follower edges are skewed on the followed account (one celebrity may hold a large
share of rows) but not on the follower, so every join between edges and tags is keyed on the
follower and aggregation by account relies on partial (map-side) aggregation. Tag rows are
hash-partitioned by user once; de-duplication, explosion and the join on the follower reuse
that partitioning. Similarities are computed by a join on tag (only pairs that share a tag
produce rows), in which a tag shared by very many accounts is split by the pairs it gives."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanlens.functions.tags import tag_entries
from fanlens.operators.reach import first_followed
from fanlens.operators.skew import pair_join
from fanlens.operators.stats import sorted_index
from fanlens.session import written

#: Follower edges whose tags one task sums up; adaptive execution would give it as many as fit by their size on disk.
EDGES_PER_TASK = 500_000
#: Tag lists that one task takes apart; a list has about ten entries.
LISTS_PER_TASK = 100_000


def dealt_by_user(rows: DataFrame, user: str, rows_per_task: int) -> DataFrame:
    """``rows`` hash-partitioned by ``user``, with more tasks as rows grow. Ids take little room on disk, by which adaptive
    execution sizes tasks, but each takes a hundred bytes in a task that groups them."""
    tasks = math.ceil(rows.count() / rows_per_task)
    return rows.repartition(tasks, user) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(user)


def snapshot_tags(user_tags: DataFrame, dt: str = "working") -> DataFrame:
    """Distinct tag-list rows of one snapshot, hash-partitioned by ``uid``."""
    return dealt_by_user(user_tags.where(F.col("dt") == dt).select("uid", "tags"), "uid", LISTS_PER_TASK).distinct()


def explode_tags(tag_rows: DataFrame, drop_digits: int = 0) -> DataFrame:
    """``uid, tag, score``: one row per valid entry (a tag repeated in a list gives a row each).
    ``drop_digits`` cuts that many trailing characters from each score first."""
    return tag_entries(tag_rows, "tags", keep=("uid",), drop_digits=drop_digits)


def follower_edges(follows: DataFrame, dt: str = "20260131") -> DataFrame:
    """Distinct ``(fans_uid, atten_uid)`` edges of one snapshot, partitioned by follower."""
    return dealt_by_user(follows.where(F.col("dt") == dt).select("fans_uid", "atten_uid"), "fans_uid", EDGES_PER_TASK).distinct()


def audience_entries(edges: DataFrame, entries: DataFrame) -> DataFrame:
    """``account, tag, score`` for every valid tag entry of every follower of every account."""
    return (edges.join(entries, edges["fans_uid"] == entries["uid"])
            .select(F.col("atten_uid").alias("account"), "tag", "score"))


def audience_tag_scores(accounts: DataFrame, edges: DataFrame, entries: DataFrame) -> DataFrame:
    """``account, tag, score_sum``: follower score sums per tag for the listed accounts only
    (edges are restricted to the list before the follower join)."""
    kept = edges.join(accounts.withColumnRenamed("uid", "atten_uid"), "atten_uid", "left_semi")
    return (audience_entries(kept, entries).groupBy("account", "tag")
            .agg(F.sum("score").cast("bigint").alias("score_sum")))


def audience_profile(edges: DataFrame, entries: DataFrame) -> DataFrame:
    """``account, tag, score_sum, fans`` for every followed account: score sum and number of
    follower entries per tag (no threshold).

    A task keeps a sum per account and tag of its followers, so followers are dealt into more tasks as edges grow."""
    edges = written(edges, "follower_edges")
    tasks = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(edges.count() / EDGES_PER_TASK))
    return (audience_entries(edges.repartition(tasks, "fans_uid"), entries.repartition(tasks, "uid")).groupBy("account", "tag")
            .agg(F.sum("score").cast("bigint").alias("score_sum"),
                 F.count(F.lit(1)).alias("fans")))


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group. The rank filter becomes a partial top-k before the shuffle
    (``WindowGroupLimit``), so a hot group never ships more than k rows per task."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_audience_tags(profile: DataFrame, min_fans: int = 50, k: int = 50) -> DataFrame:
    """Each account's ``k`` tags with most followers among tags with at least ``min_fans``;
    ties by tag (code-point order)."""
    kept = profile.where(F.col("fans") >= min_fans)
    return top_k_per_group(kept, "account", [F.col("fans").desc(), F.col("tag").asc()], k)


def select_profiles(profile: DataFrame, ids: DataFrame) -> DataFrame:
    """Profiles of the accounts in an id list (a set, so repeated ids never repeat rows)."""
    return profile.join(ids.withColumnRenamed("uid", "account"), "account", "left_semi")


def profile_norms(profile: DataFrame) -> DataFrame:
    return profile.groupBy("account").agg(
        F.sqrt(F.sum(F.col("fans").cast("double") * F.col("fans"))).alias("norm"))


def positive_similarities(adv: DataFrame, inf: DataFrame) -> DataFrame:
    """``advertiser, influencer, similarity`` for pairs sharing at least one tag: cosine of the
    follower-count vectors, norms over each account's kept tags. Computed by a join on tag in
    which a tag that gives very many pairs is split across tasks."""
    a = adv.select(F.col("account").alias("advertiser"), "tag", F.col("fans").alias("fa"))
    i = inf.select(F.col("account").alias("influencer"), "tag", F.col("fans").alias("fi"))
    dots = (pair_join(a, i, "tag").groupBy("advertiser", "influencer")
            .agg(F.sum(F.col("fa").cast("double") * F.col("fi")).alias("dot")))
    na = profile_norms(adv).select(F.col("account").alias("advertiser"), F.col("norm").alias("na"))
    ni = profile_norms(inf).select(F.col("account").alias("influencer"), F.col("norm").alias("ni"))
    sim = F.least(F.lit(1.0), F.try_divide(F.col("dot"), F.col("na") * F.col("ni")))
    return (dots.join(na, "advertiser").join(ni, "influencer")
            .select("advertiser", "influencer", sim.alias("similarity")))


def all_pairs(advertisers: DataFrame, influencers: DataFrame) -> DataFrame:
    """Every advertiser x influencer id pair. The result is the product by definition; both
    sides are de-duplicated id lists."""
    return advertisers.select(F.col("uid").alias("advertiser")).crossJoin(
        influencers.select(F.col("uid").alias("influencer")))


def top_matches(positive: DataFrame, advertisers: DataFrame, influencers: DataFrame,
                k: int = 50) -> DataFrame:
    """The ``k`` best influencers per advertiser by similarity rounded to 9 places (ties by
    influencer id), from the positive pairs plus zero-similarity fill.

    Zero fill never needs the full product: an advertiser's zero-similarity rows in rank order
    are the smallest influencer ids it has no positive pair with, and they always lie among
    the ``k`` smallest influencer ids overall (k ids, fetched by a distributed top-k)."""
    smallest = [r["uid"] for r in influencers.select("uid").orderBy("uid").limit(k).collect()]
    if not smallest:
        return positive.sparkSession.createDataFrame(
            [], "advertiser bigint, influencer bigint, similarity double, rank int")
    fill = (advertisers.select(F.col("uid").alias("advertiser"),
                               F.explode(F.array(*[F.lit(u).cast("bigint") for u in smallest])).alias("influencer"))
            .join(positive.select("advertiser", "influencer"), ["advertiser", "influencer"], "left_anti")
            .withColumn("similarity", F.lit(0.0)))
    cand = positive.select("advertiser", "influencer", "similarity").unionByName(fill)
    order = [F.round("similarity", 9).desc(), F.col("influencer").asc()]
    return top_k_per_group(cand, "advertiser", order, k).select(
        "advertiser", "influencer", "similarity", F.col("rank").cast("int"))


def bounded_matches(adv: DataFrame, inf: DataFrame, k: int = 50, share: float = 0.95) -> DataFrame:
    """The ``k`` best influencers per advertiser with positive similarity, in the order of :func:`top_matches`,
    without completing the similarity of pairs that can't be among them.

    An advertiser's heaviest tags, those that make up ``share`` of its squared length, are joined first. The rest of
    a similarity is at most the product of the lengths that both profiles have left (Cauchy-Schwarz), so a pair is
    completed only if that could lift it to the advertiser's k-th best so far. Pairs that share light tags only
    are below ``sqrt(1 - share)``; an advertiser whose k-th best is no higher is scored in full. No match is lost."""
    by_weight = Window.partitionBy("advertiser").orderBy(F.col("fa").desc(), "tag").rowsBetween(Window.unboundedPreceding, -1)
    square = F.pow(F.col("fa") / F.col("na"), 2)
    a = (adv.join(profile_norms(adv), "account").select(F.col("account").alias("advertiser"), "tag", F.col("fans").alias("fa"), F.col("norm").alias("na"))
         .withColumn("heavy", F.coalesce(F.sum(square).over(by_weight), F.lit(0.0)) < share))
    a = written(a.withColumn("left", F.sum(F.when(F.col("heavy"), 0.0).otherwise(square)).over(Window.partitionBy("advertiser"))), "advertiser_tags")
    i = written(inf.join(profile_norms(inf), "account").select(F.col("account").alias("influencer"), "tag", F.col("fans").alias("fi"),
                                                                F.col("norm").alias("ni")), "influencer_tags")
    met = F.sum(F.pow(F.col("fi") / F.col("ni"), 2))
    pairs = (pair_join(a.where("heavy"), i, "tag").groupBy("advertiser", "influencer")
             .agg(F.sum(F.col("fa").cast("double") * F.col("fi")).alias("dot"), F.max(F.col("na") * F.col("ni")).alias("lengths"),
                  F.sqrt(F.max("left") * F.greatest(F.lit(0.0), 1 - met)).alias("open"))
             .withColumn("low", F.col("dot") / F.col("lengths")))
    pairs = written(pairs, "heavy_tag_pairs")
    kth = (top_k_per_group(pairs.select("advertiser", "low", "influencer"), "advertiser", [F.col("low").desc(), "influencer"], k)
           .where(F.col("rank") == k).select("advertiser", F.col("low").alias("least")))
    # Sums differ in their last digits by the order of their terms, and ranks round to nine places.
    slack = 1e-8
    sure = kth.where(F.col("least") > (1 - share) ** 0.5 + slack)
    hopeful = pairs.join(sure, "advertiser").where(F.col("low") + F.col("open") + slack >= F.col("least"))
    rest = (hopeful.select("advertiser", "influencer").join(a.where("not heavy").select("advertiser", "tag", "fa"), "advertiser")
            .join(i.select("influencer", "tag", "fi"), ["influencer", "tag"]).groupBy("advertiser", "influencer")
            .agg(F.sum(F.col("fa").cast("double") * F.col("fi")).alias("more")))
    completed = hopeful.join(rest, ["advertiser", "influencer"], "left").select(
        "advertiser", "influencer", F.least(F.lit(1.0), (F.col("dot") + F.coalesce("more", F.lit(0.0))) / F.col("lengths")).alias("similarity"))
    in_full = positive_similarities(adv.join(sure.select(F.col("advertiser").alias("account")), "account", "left_anti"), inf)
    order = [F.round("similarity", 9).desc(), F.col("influencer").asc()]
    return top_k_per_group(completed.unionByName(in_full), "advertiser", order, k).select(
        "advertiser", "influencer", "similarity", F.col("rank").cast("int"))


def pair_stats(positive: DataFrame, advertisers: DataFrame, influencers: DataFrame) -> DataFrame:
    """``pairs, advertisers, influencers, positive`` of the full pair table, from the id lists
    and the positive pairs (the product is never materialised)."""
    na = advertisers.select(F.count(F.lit(1))).scalar()
    ni = influencers.select(F.count(F.lit(1))).scalar()
    npos = positive.where(F.col("similarity") > 0).select(F.count(F.lit(1))).scalar()
    one = advertisers.sparkSession.range(1)
    return one.select((na * ni).cast("bigint").alias("pairs"), na.cast("bigint").alias("advertisers"),
                      ni.cast("bigint").alias("influencers"), npos.cast("bigint").alias("positive"))


def tag_vocabulary(entries: DataFrame) -> DataFrame:
    """``tag, tag_id``: distinct tags numbered 0..n-1 in code-point order."""
    return sorted_index(entries.select("tag"), "tag", "tag_id")


def encode_tags(entries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``uid, tag_id, rating``: per user and tag the summed scores (a repeated tag adds). The
    vocabulary is one row per distinct tag; the join is planned at run time (broadcast while
    it is small)."""
    per = entries.groupBy("uid", "tag").agg(F.sum("score").cast("double").alias("rating"))
    return per.join(vocabulary, "tag").select("uid", "tag_id", "rating")


def follower_counts(follows: DataFrame, dt: str = "20260131") -> DataFrame:
    """``account, followers, edges``: exact distinct followers and edge rows per account. Copies of an edge meet in the
    task of its follower, so only counts per account are shuffled after that."""
    edges = dealt_by_user(follows.where(F.col("dt") == dt).select("fans_uid", "atten_uid"), "fans_uid", EDGES_PER_TASK)
    return (edges.groupBy("fans_uid", "atten_uid").agg(F.count(F.lit(1)).alias("n")).groupBy(F.col("atten_uid").alias("account"))
            .agg(F.count("fans_uid").alias("followers"), F.sum("n").alias("edges")))


def approx_follower_counts(follows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dt, account, followers``: estimated distinct followers (relative standard error ``rsd``),
    per snapshot, in one pass without de-duplicating edges. The sketches stay small for accounts with few
    followers, which most are."""
    buckets_log2 = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return (follows.groupBy("dt", F.col("atten_uid").alias("account"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("fans_uid", buckets_log2)), F.lit(0)).alias("followers")))


def tag_user_counts(tag_rows: DataFrame) -> DataFrame:
    """``tag, users``: distinct users holding each tag. Rows arrive partitioned by uid, so the
    per-user de-duplication of (uid, tag) needs no further shuffle; only per-tag partial
    counts cross the network."""
    entries = explode_tags(tag_rows).select("uid", "tag").distinct()
    return entries.groupBy("tag").agg(F.count(F.lit(1)).alias("users"))


def campaign_reach(matches: DataFrame, edges: DataFrame) -> DataFrame:
    """``advertiser, rank, influencer, followers, added, reach`` for ranked ``matches``: the influencer's
    followers, those of them who follow neither the advertiser nor a better-ranked influencer, and the
    running sum of these. ``edges`` are distinct.

    A person counts at the first account of an advertiser's list they follow; the advertiser itself leads
    the list with rank 0."""
    ranked = matches.select("advertiser", "influencer", "rank")
    ranked = ranked.unionByName(ranked.select("advertiser", F.col("advertiser").alias("influencer"), F.lit(0).alias("rank")).distinct())
    fans = written(edges.withColumnRenamed("atten_uid", "influencer")
                   .join(ranked.select("influencer").distinct(), "influencer", "left_semi"), "matched_followers")
    added = first_followed(fans, ranked)
    followers = fans.groupBy("influencer").agg(F.count(F.lit(1)).alias("followers"))
    so_far = Window.partitionBy("advertiser").orderBy("rank")
    return (matches.select("advertiser", "rank", "influencer").join(followers, "influencer", "left")
            .join(added, ["advertiser", "rank"], "left").na.fill(0, ["followers", "added"])
            .select("advertiser", "rank", "influencer", "followers", "added", F.sum("added").over(so_far).alias("reach")))


def similarity_to_group(ratings: DataFrame, group: DataFrame) -> DataFrame:
    """``uid, similarity``: cosine between every user's tag ratings and the summed ratings of the users in
    ``group``. 0 without a common tag, NULL where either side has no rating above 0."""
    profile = written(ratings.join(group, "uid", "left_semi").groupBy("tag_id").agg(F.sum("rating").alias("weight")), "group_profile")
    group_norm = profile.select(F.sqrt(F.sum(F.col("weight") * F.col("weight")))).scalar()
    users = ratings.join(profile, "tag_id", "left").groupBy("uid").agg(
        F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"),
        F.sum(F.col("rating") * F.coalesce("weight", F.lit(0.0))).alias("dot"))
    return users.select("uid", F.least(F.lit(1.0), F.try_divide("dot", F.col("norm") * group_norm)).alias("similarity"))


def strongest_tags(ratings: DataFrame) -> DataFrame:
    """``uid, tag_id, rating``: the highest-rated tag (ties by id) of every user with at least two tags."""
    return (ratings.groupBy("uid").agg(F.count(F.lit(1)).alias("tags"),
                                       F.min(F.struct((-F.col("rating")).alias("r"), "tag_id")).alias("top"))
            .where("tags >= 2").select("uid", "top.tag_id", (-F.col("top.r")).alias("rating")))


def popular_ranks(hidden: DataFrame, ratings: DataFrame) -> DataFrame:
    """``uid, popular_rank``: the place of each user's hidden tag among the tags that the user does not have,
    those with most users first (ties by id). It is the tag's place among all tags less the better-placed
    tags of the user, so no list of suggestions is built."""
    by_users = ratings.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n")).select(F.struct((-F.col("n")).alias("n"), "tag_id").alias("tag"))
    places = sorted_index(by_users, "tag", "place").select("tag.tag_id", "place")
    target = hidden.select("uid", "tag_id").join(places, "tag_id").select("uid", F.col("place").alias("target"))
    own = ratings.join(places, "tag_id").select("uid", "place")
    return (target.join(own, "uid", "left").groupBy("uid", "target").agg(F.count_if(F.col("place") < F.col("target")).alias("better"))
            .select("uid", (F.col("target") - F.col("better") + 1).cast("int").alias("popular_rank")))
