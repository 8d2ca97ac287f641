"""Reach and authority in the follower network against plain versions on small graphs."""

import random

import numpy as np
import pytest

from fanlens.operators.network import authority, lineup
from fanlens.plans.customer_jobs import influencer_authority, influencer_lineup

EDGES = "fans_uid bigint, atten_uid bigint"


def plain_lineup(edges, influencers, k):
    fans = {i: {f for f, a in edges if a == i} for i in influencers}
    seen, out = set(), []
    while len(out) < k:
        best = min(fans, key=lambda i: (-len(fans[i] - seen), i), default=None)
        if best is None or not fans[best] - seen:
            break
        added = len(fans[best] - seen)
        seen |= fans[best]
        out.append((len(out) + 1, best, len(fans[best]), added, len(seen)))
    return out


def plain_authority(edges):
    edges = sorted({(f, a) for f, a in edges if f != a})
    ids = sorted({u for e in edges for u in e})
    at, n = {u: i for i, u in enumerate(ids)}, len(ids)
    passed = np.zeros((n, n))
    for f, a in edges:
        passed[at[a], at[f]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def random_edges(people, accounts, edges, seed):
    pick = random.Random(seed)
    return sorted({(pick.randrange(people), int(accounts * pick.random() ** 2)) for _ in range(edges)})


@pytest.mark.parametrize("k", [3, 50])
def test_lineup_equals_plain_greedy_choice(spark, k):
    edges, influencers = random_edges(120, 40, 260, seed=k), list(range(5, 45))
    got = lineup(spark.createDataFrame(edges, EDGES), spark.createDataFrame([(i,) for i in influencers * 2], "uid bigint"), k)
    assert sorted(map(tuple, got.collect())) == plain_lineup(edges, influencers, k)


def test_lineup_without_followers_is_empty(spark):
    assert lineup(spark.createDataFrame([(1, 2)], EDGES), spark.createDataFrame([(3,)], "uid bigint")).count() == 0


@pytest.mark.parametrize("edges", [
    random_edges(60, 60, 200, seed=1),
    [(i, 100) for i in range(50)] + [(100, 101), (101, 100), (100, 100)],  # a star and an unknown who follow each other
    [(i, i + 1) for i in range(30)],
], ids=["random", "cycle", "chain"])
def test_authority_equals_the_solved_equations(spark, edges):
    want = plain_authority(edges)
    got = {r.uid: r for r in authority(spark.createDataFrame(edges, EDGES)).collect()}
    assert got.keys() == want.keys() and sum(r.score for r in got.values()) == pytest.approx(1)
    assert all(r.score == pytest.approx(want[u], rel=1e-3) for u, r in got.items())
    assert all(r.followers == len({f for f, a in edges if a == u != f}) for u, r in got.items())


def test_no_edges_have_no_accounts(spark):
    assert authority(spark.createDataFrame([], EDGES)).count() == 0


def test_jobs_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    follows = spark.read.parquet(f"{folder}/follows.parquet").where("dt = '20260131'")
    edges = {(r.fans_uid, r.atten_uid) for r in follows.collect()}
    kols = {r.uid for r in spark.read.parquet(f"{folder}/account_lists.parquet").where("list_name = 'kol'").collect()}
    assert sorted(map(tuple, influencer_lineup(spark, folder).collect())) == plain_lineup(edges, kols, 50)
    accounts = {u for f, a in edges if f != a for u in (f, a)}
    scores = {r.influencer: r.score for r in influencer_authority(spark, folder).collect()}
    assert scores.keys() == kols & accounts
    if len(accounts) < 5000:
        want = plain_authority(edges)
        assert all(s == pytest.approx(want[u], rel=1e-3) for u, s in scores.items())
