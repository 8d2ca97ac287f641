"""Bounded search for the best matches against all similarities."""

import random

import pytest
from pyspark.sql import functions as F
from fanlens.operators.audience import bounded_matches, positive_similarities, top_k_per_group


@pytest.mark.parametrize("tags,k", [(12, 5), (12, 80), (300, 5)], ids=["alike", "fewer than k", "few common tags"])
def test_equals_ranking_all_positive_pairs(spark, tags, k):
    pick = random.Random(tags + k)

    def profiles(first, accounts):
        held = {(first + a, int(tags * pick.random() ** 2)) for a in range(accounts) for _ in range(pick.randint(1, 30))}
        return spark.createDataFrame([(a, f"tag{t}", 50 + int(3000 * pick.random() ** 4 / (1 + t))) for a, t in sorted(held)],
                                     "account bigint, tag string, fans bigint")

    adv, inf = profiles(0, 15), profiles(10, 60)
    order = [F.round("similarity", 9).desc(), "influencer"]
    want = {(r.advertiser, r["rank"]): r for r in top_k_per_group(positive_similarities(adv, inf), "advertiser", order, k).collect()}
    got = {(r.advertiser, r["rank"]): r for r in bounded_matches(adv, inf, k, share=0.8).collect()}
    assert got.keys() == want.keys()
    for place, row in want.items():
        assert got[place].influencer == row.influencer and got[place].similarity == pytest.approx(row.similarity, rel=1e-12)
