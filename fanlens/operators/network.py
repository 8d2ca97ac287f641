"""The follower network as a whole: who reaches most people together, and whose followers count most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.session import written


def lineup(edges: DataFrame, influencers: DataFrame, k: int = 50) -> DataFrame:
    """``rank, influencer, followers, added, reach``: up to ``k`` influencers (``uid``), each the one with most
    followers who follow none of those before it (ties by smallest id), until nobody would be added.

    ``edges`` are distinct. People who follow the same influencers are counted as one row first, so that a choice
    costs one pass over the distinct sets that it leaves over; the choices alone reach the driver."""
    fans = edges.join(influencers.select(F.col("uid").alias("atten_uid")).distinct(), "atten_uid", "left_semi")
    audiences = written(fans.groupBy("fans_uid").agg(F.array_sort(F.collect_set("atten_uid")).alias("follows"))
                        .groupBy("follows").agg(F.count(F.lit(1)).alias("people")), "audiences")
    rest, chosen, reach = audiences, [], 0
    while len(chosen) < k:
        best = (rest.select(F.explode("follows").alias("influencer"), "people").groupBy("influencer")
                .agg(F.sum("people").alias("added")).orderBy(F.desc("added"), "influencer").first())
        if best is None:
            break
        reach += best.added
        chosen.append((len(chosen) + 1, best.influencer, best.added, reach))
        rest = rest.where(~F.array_contains("follows", best.influencer))
        if len(chosen) % 10 == 0:
            rest = written(rest, "unreached")
    choices = edges.sparkSession.createDataFrame(chosen, "rank int, influencer bigint, added bigint, reach bigint")
    followers = (fans.join(choices.select(F.col("influencer").alias("atten_uid")), "atten_uid", "left_semi")
                 .groupBy(F.col("atten_uid").alias("influencer")).agg(F.count(F.lit(1)).alias("followers")))
    return choices.join(followers, "influencer").select("rank", "influencer", "followers", "added", "reach")


def authority(edges: DataFrame, passed_on: float = 0.85, error: float = 2e-4) -> DataFrame:
    """``uid, followers, score`` of every account on either end of ``edges`` (distinct; self-follows are ignored).

    Every account passes ``passed_on`` of its score on to those it follows, in equal parts; what is not passed on,
    and the part of accounts that follow nobody, is spread evenly. The scores sum to 1. They are within the share
    ``2 * error`` of the exact solution.

    What is spread evenly is the same for all, so scores are ``weight / sum of weights`` with ``weight = 1 + what
    followers pass on``. An account without followers weighs 1, which leaves only edges from followers with an
    audience of their own to the repeated steps. Each step adds what arrives over one edge more."""
    edges = written(edges.where("fans_uid <> atten_uid").select("fans_uid", "atten_uid"), "follower_edges")
    ends = F.explode(F.array(F.struct(F.col("fans_uid").alias("uid"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                             F.struct(F.col("atten_uid").alias("uid"), F.lit(0).alias("out"), F.lit(1).alias("in"))))
    accounts = written(edges.select(ends.alias("e")).groupBy("e.uid").agg(F.sum("e.out").alias("follows"), F.sum("e.in").alias("followers")),
                       "accounts")
    shares = written(edges.join(accounts.where("follows > 0").select(
        F.col("uid").alias("fans_uid"), (F.lit(passed_on) / F.col("follows")).alias("share"), (F.col("followers") > 0).alias("heard")), "fans_uid"),
        "follower_shares")
    direct = shares.where("not heard").groupBy(F.col("atten_uid").alias("uid")).agg(F.sum("share").alias("direct"))
    weight = 1 + F.coalesce("direct", F.lit(0.0))
    state = written(accounts.where("followers > 0").join(direct, "uid", "left").select("uid", weight.alias("weight"), weight.alias("step")), "weights")
    links = shares.where("heard")
    while True:
        arrived = (links.join(state.select(F.col("uid").alias("fans_uid"), "step"), "fans_uid")
                   .groupBy(F.col("atten_uid").alias("uid")).agg(F.sum(F.col("share") * F.col("step")).alias("arrived")))
        step = F.coalesce("arrived", F.lit(0.0))
        state = written(state.join(arrived, "uid", "left").select(
            "uid", (F.col("weight") + step).alias("weight"), step.alias("step"), F.try_divide(step, "step").alias("ratio")), "weights")
        total, open_sum, largest, ratio = state.agg(F.sum("weight"), F.sum("step"), F.max(F.col("step") / F.col("weight")), F.max("ratio")).first()
        # If no account's step grows by more than ``ratio``, later steps are a geometric series at most. In any case
        # later steps sum to passed_on / (1 - passed_on) of this one over all accounts, and no weight is below 1.
        if not open_sum or open_sum * passed_on / (1 - passed_on) <= error or (ratio < 1 and largest * ratio / (1 - ratio) <= error):
            break
    total = (total or 0.0) + accounts.where("followers = 0").count()
    return (accounts.join(state.select("uid", "weight"), "uid", "left")
            .select("uid", "followers", (F.coalesce("weight", F.lit(1.0)) / F.lit(total)).alias("score")))


def follower_changes(follows: DataFrame, old: str, new: str) -> DataFrame:
    """``account, followers_before, followers_after, gained, lost`` between two snapshots (``dt``) of follower
    edges. Repeated edges count once."""
    pairs = (follows.where(F.col("dt").isin(old, new)).groupBy(F.col("atten_uid").alias("account"), "fans_uid")
             .agg(F.bool_or(F.col("dt") == old).alias("before"), F.bool_or(F.col("dt") == new).alias("after")))
    return pairs.groupBy("account").agg(
        F.count_if("before").alias("followers_before"), F.count_if("after").alias("followers_after"),
        F.count_if(F.col("after") & ~F.col("before")).alias("gained"), F.count_if(F.col("before") & ~F.col("after")).alias("lost"))
