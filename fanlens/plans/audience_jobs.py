"""Audience jobs: tag long form, vocabulary and ratings, follower tag profiles, advertiser to
influencer matching, follower counts and tag reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanlens.operators import audience as A
from fanlens.operators.blocked import blocked_recommendations
from fanlens.operators.profile_product import best_profile_matches, profile_cosines
from fanlens.operators.ratings import item_cosine
from fanlens.plans.rfm_jobs import rule_segment_labels
from fanlens.session import job_dir, save_table, written
from fanlens.sources.tables import id_list, read_table
from fanlens.sources.text import write_delimited
from fanlens.sources.outputs import replace_folder

FOLLOW_SNAPSHOT = "20260131"
TAG_SNAPSHOT = "working"


def _entries(spark, data_dir, tag_dt=TAG_SNAPSHOT):
    return A.explode_tags(A.snapshot_tags(read_table(spark, data_dir, "user_tags"), tag_dt))


def _edges(spark, data_dir, follow_dt=FOLLOW_SNAPSHOT):
    return A.follower_edges(read_table(spark, data_dir, "follows"), follow_dt)


def _lists(spark, data_dir, list_dt=None):
    lists = read_table(spark, data_dir, "account_lists")
    return id_list(lists, "advertiser", list_dt), id_list(lists, "kol", list_dt)


def explode_user_tags(spark: SparkSession, data_dir: str, tag_dt: str = TAG_SNAPSHOT) -> DataFrame:
    """One row per valid ``tag:score`` entry of each user's tag list in the snapshot."""
    return _entries(spark, data_dir, tag_dt)


def tag_vocabulary(spark: SparkSession, data_dir: str, tag_dt: str = TAG_SNAPSHOT) -> DataFrame:
    """Every tag in use numbered 0..n-1 in code-point order."""
    return A.tag_vocabulary(_entries(spark, data_dir, tag_dt))


def tag_ratings(spark: SparkSession, data_dir: str, tag_dt: str = TAG_SNAPSHOT,
                out_dir: str | None = None, job: str = "tag_rating_encoding") -> tuple[DataFrame, DataFrame]:
    """(vocabulary, ratings), both written; used by the tag recommendation job too."""
    root = job_dir(spark, job, out_dir, data_dir)
    entries = _entries(spark, data_dir, tag_dt)
    vocab = save_table(A.tag_vocabulary(entries), f"{root}/vocabulary")
    ratings = save_table(A.encode_tags(entries, vocab), f"{root}/ratings")
    return vocab, ratings


def tag_rating_encoding(spark: SparkSession, data_dir: str, tag_dt: str = TAG_SNAPSHOT,
                        out_dir: str | None = None) -> DataFrame:
    """Users' tags as ``uid, tag_id, rating`` for collaborative filtering; writes the vocabulary
    table and the ratings as comma-separated lines."""
    _, ratings = tag_ratings(spark, data_dir, tag_dt, out_dir)
    write_delimited(ratings, f"{job_dir(spark, 'tag_rating_encoding', out_dir, data_dir)}/lines", sep=",")
    return ratings


def audience_tag_scores(spark: SparkSession, data_dir: str, follow_dt: str = FOLLOW_SNAPSHOT,
                        tag_dt: str = TAG_SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Per influencer and tag the summed tag scores of its followers; written as
    comma-separated ``account,tag,score_sum`` lines."""
    _, kols = _lists(spark, data_dir)
    scores = A.audience_tag_scores(kols, _edges(spark, data_dir, follow_dt), _entries(spark, data_dir, tag_dt))
    root = job_dir(spark, "audience_tag_scores", out_dir, data_dir)
    scores = save_table(scores, f"{root}/table")
    write_delimited(scores, f"{root}/lines", sep=",")
    return scores


def audience_tag_profiles(spark: SparkSession, data_dir: str, follow_dt: str = FOLLOW_SNAPSHOT,
                          tag_dt: str = TAG_SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Per followed account and tag: follower score sum and entry count; written as
    tab-separated lines."""
    prof = A.audience_profile(_edges(spark, data_dir, follow_dt), _entries(spark, data_dir, tag_dt))
    root = job_dir(spark, "audience_tag_profiles", out_dir, data_dir)
    prof = save_table(prof, f"{root}/table")
    write_delimited(prof, f"{root}/lines", sep="\t")
    return prof


def profiles(spark: SparkSession, data_dir: str, follow_dt: str = FOLLOW_SNAPSHOT,
             tag_dt: str = TAG_SNAPSHOT, min_fans: int = 50, k: int = 50) -> DataFrame:
    """The kept audience profiles (lazy)."""
    prof = A.audience_profile(_edges(spark, data_dir, follow_dt), _entries(spark, data_dir, tag_dt))
    return A.top_audience_tags(prof, min_fans, k)


def top_audience_tags(spark: SparkSession, data_dir: str, follow_dt: str = FOLLOW_SNAPSHOT,
                      tag_dt: str = TAG_SNAPSHOT, min_fans: int = 50, k: int = 50,
                      out_dir: str | None = None) -> DataFrame:
    """Each account's 50 tags with most followers (at least 50 each); writes the profile table."""
    top = profiles(spark, data_dir, follow_dt, tag_dt, min_fans, k).select(
        "account", "tag", "score_sum", "fans", F.col("rank").cast("int"))
    return save_table(top, f"{job_dir(spark, 'top_audience_tags', out_dir, data_dir)}/table")


def _matching_inputs(spark, data_dir, run_job, out_dir=None):
    """Kept profiles of the listed accounts only, written once and restricted to each list;
    list members without a profile are dropped. A profile depends only on its own account's
    followers, so edges are cut to the two lists before the follower join (most followed
    accounts are on neither list)."""
    advertisers, kols = _lists(spark, data_dir)
    listed = advertisers.unionByName(kols).distinct().withColumnRenamed("uid", "atten_uid")
    edges = _edges(spark, data_dir).join(listed, "atten_uid", "left_semi")
    prof = A.top_audience_tags(A.audience_profile(edges, _entries(spark, data_dir)))
    prof = written(prof.select("account", "tag", "fans"), run_job)
    with_profile = prof.select(F.col("account").alias("uid")).distinct()
    advertisers = advertisers.join(with_profile, "uid", "left_semi")
    kols = kols.join(with_profile, "uid", "left_semi")
    return A.select_profiles(prof, advertisers), A.select_profiles(prof, kols), advertisers, kols


def audience_match(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cosine similarity of every advertiser and influencer audience profile, zero-overlap and
    self pairs included; written as the pair table."""
    adv, inf, advertisers, kols = _matching_inputs(spark, data_dir, "audience_match")
    pairs = profile_cosines(adv, inf, advertisers, kols)
    return save_table(pairs, f"{job_dir(spark, 'audience_match', out_dir, data_dir)}/table")


def top_influencer_matches(spark: SparkSession, data_dir: str, k: int = 50,
                           out_dir: str | None = None) -> DataFrame:
    """For each advertiser the ``k`` influencers with the most alike audiences; also written as
    one line per advertiser listing its ranked influencers."""
    adv, inf, advertisers, kols = _matching_inputs(spark, data_dir, "top_influencer_matches")
    top = best_profile_matches(adv, inf, advertisers, kols, k)
    root = job_dir(spark, "top_influencer_matches", out_dir, data_dir)
    top = save_table(top, f"{root}/table")
    lines = (top.groupBy("advertiser")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "influencer", "similarity"))).alias("l"))
             .select(F.concat_ws("\t", F.col("advertiser").cast("string"),
                                 F.concat_ws(",", F.transform("l", lambda x: F.concat_ws(
                                     ":", x["influencer"].cast("string"), x["similarity"].cast("string")))))
                     .alias("value")))
    replace_folder(spark, f"{root}/lines", lines.write.text)
    return top


def approx_influencer_matches(spark: SparkSession, data_dir: str, k: int = 50, share: float = 0.95) -> DataFrame:
    """Top ``k`` influencers per advertiser where scoring every pair is too costly: pairs that can't be among them
    are given up after the advertiser's heaviest tags (``share`` of its profile). Pairs without a common tag are
    left out."""
    adv, inf, advertisers, kols = _matching_inputs(spark, data_dir, "approx_influencer_matches")
    return best_profile_matches(adv, inf, advertisers, kols, k, share).where("similarity > 0")


def candidate_pairs(spark: SparkSession, data_dir: str, list_dt: str = FOLLOW_SNAPSHOT,
                    out_dir: str | None = None) -> DataFrame:
    """Every influencer and advertiser id pair of the two lists; written tab-separated."""
    advertisers, kols = _lists(spark, data_dir, list_dt)
    pairs = A.all_pairs(advertisers, kols).select("influencer", "advertiser")
    root = job_dir(spark, "candidate_pairs", out_dir, data_dir)
    pairs = save_table(pairs, f"{root}/table")
    write_delimited(pairs, f"{root}/lines", sep="\t")
    return pairs


def match_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and coverage of the advertiser-influencer similarity table."""
    adv, inf, advertisers, kols = _matching_inputs(spark, data_dir, "match_pair_stats")
    return A.pair_stats(profile_cosines(adv, inf, advertisers, kols), advertisers, kols)


def account_follower_counts(spark: SparkSession, data_dir: str, follow_dt: str = FOLLOW_SNAPSHOT) -> DataFrame:
    """Exact distinct followers and edge rows of every followed account in a snapshot."""
    return A.follower_counts(read_table(spark, data_dir, "follows"), follow_dt)


def approx_follower_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct followers per account for all snapshots at once."""
    return A.approx_follower_counts(read_table(spark, data_dir, "follows"), rsd)


def approx_top_tags(spark: SparkSession, data_dir: str, tag_dt: str = TAG_SNAPSHOT, n: int = 100) -> DataFrame:
    """The ``n`` tags held by most users. Counting is per-user de-duplicated inside the uid
    partitioning and pre-aggregated per tag before the shuffle, which makes the count exact at
    the cost of an estimate."""
    tag_rows = A.snapshot_tags(read_table(spark, data_dir, "user_tags"), tag_dt)
    counts = A.tag_user_counts(tag_rows)
    order = [F.col("users").desc(), F.col("tag").asc()]
    # The window runs over the n rows left after the distributed top-n (a bounded set).
    return (counts.orderBy(*order).limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))


def campaign_reach(spark: SparkSession, data_dir: str, k: int = 50, out_dir: str | None = None) -> DataFrame:
    """People that each of an advertiser's best-matching influencers would add to a campaign, in rank
    order."""
    root = job_dir(spark, "campaign_reach", out_dir, data_dir)
    matches = top_influencer_matches(spark, data_dir, k, f"{root}/matches")
    return save_table(A.campaign_reach(matches, _edges(spark, data_dir)), f"{root}/table")


def lookalike_prospects(spark: SparkSession, data_dir: str, segment: str = "peak_high_value",
                        out_dir: str | None = None) -> DataFrame:
    """Users who never bought, by how alike their interests are to those of the customers in ``segment``.
    Written most similar first."""
    root = job_dir(spark, "lookalike_prospects", out_dir, data_dir)
    _, ratings = tag_ratings(spark, data_dir, out_dir=f"{root}/encoding")
    best = rule_segment_labels(spark, data_dir).where(F.col("segment") == segment).select("uid")
    spend = read_table(spark, data_dir, "spend_report")
    buyers = (read_table(spark, data_dir, "boost_orders").select("uid")
              .union(spend.select("cust_uid")).union(spend.select("cost_uid"))
              .union(read_table(spark, data_dir, "fans_report").select("cust_uid")).dropna().distinct())
    prospects = A.similarity_to_group(ratings, best).join(buyers, "uid", "left_anti")
    return save_table(prospects.orderBy(F.col("similarity").desc(), "uid"), f"{root}/table")


def tag_recommendation_holdout(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Hide every user's strongest tag and see whether it is recommended back, beside suggesting popular
    tags. Also writes the share of users with a hit of either kind."""
    root = job_dir(spark, "tag_recommendation_holdout", out_dir, data_dir)
    _, ratings = tag_ratings(spark, data_dir, out_dir=f"{root}/encoding")
    hidden = written(A.strongest_tags(ratings), "hidden_tags")
    known = written(ratings.join(hidden.select("uid", "tag_id"), ["uid", "tag_id"], "left_anti"), "known_tags")
    similar = written(item_cosine(known, by="uid", of="tag_id"), "tag_similarity")
    recommended = blocked_recommendations(known.withColumnRenamed("tag_id", "item"), similar, k)
    result = save_table(
        hidden.join(recommended.select("uid", F.col("item").alias("tag_id"), "rank"), ["uid", "tag_id"], "left")
        .join(A.popular_ranks(hidden, known).where(F.col("popular_rank") <= k), "uid", "left")
        .select("uid", "tag_id", "rating", "rank", "popular_rank"), f"{root}/table")
    save_table(result.agg((F.count("rank") / F.count("*")).alias("recommended"),
                          (F.count("popular_rank") / F.count("*")).alias("popular")), f"{root}/shares")
    return result


def tag_item_recommendations(spark: SparkSession, data_dir: str, tag_dt: str = TAG_SNAPSHOT, k: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """Ten new interest tags per user from tag-to-tag cosine similarity of users' tag scores
    (tags the user already has are excluded)."""
    root = job_dir(spark, "tag_item_recommendations", out_dir, data_dir)
    vocab, ratings = tag_ratings(spark, data_dir, tag_dt, out_dir=f"{root}/encoding")
    sims = save_table(item_cosine(ratings, by="uid", of="tag_id"), f"{root}/tag_similarity")
    recs = blocked_recommendations(ratings.select("uid", F.col("tag_id").alias("item"), "rating"), sims, k)
    return (recs.join(vocab.withColumnRenamed("tag_id", "item"), "item")
            .select("uid", F.col("item").alias("tag_id"), "tag", "score", "rank"))
