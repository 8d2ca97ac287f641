"""Followers are dealt into more tasks as edges grow."""

from fanlens.operators import audience as A


def test_tasks_grow_with_the_edges(spark, monkeypatch):
    monkeypatch.setattr(A, "EDGES_PER_TASK", 50)
    edges = spark.range(1000).selectExpr("id AS fans_uid", "id % 3 AS atten_uid")
    entries = spark.range(1000).selectExpr("id AS uid", "'a' AS tag", "id % 2 + 1 AS score")
    profile = A.audience_profile(edges, entries)
    assert "hashpartitioning(fans_uid#" in (plan := profile._jdf.queryExecution().executedPlan().toString()) and ", 20), REPARTITION_BY_NUM" in plan
    assert {r.account: (r.score_sum, r.fans) for r in profile.collect()} == {a: (sum(i % 2 + 1 for i in range(a, 1000, 3)), len(range(a, 1000, 3))) for a in range(3)}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_edges_are_told_apart_in_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(A, "EDGES_PER_TASK", 10)
    follows = spark.range(1000).selectExpr("id % 500 AS fans_uid", "id % 2 AS atten_uid", "'20260131' AS dt")
    edges = A.follower_edges(follows)
    assert ", 100), REPARTITION_BY_NUM" in plan_of(edges) and edges.count() == 500


def test_followers_are_counted_in_more_tasks_as_edges_grow(spark, monkeypatch):
    monkeypatch.setattr(A, "EDGES_PER_TASK", 10)
    follows = spark.range(1000).selectExpr("id % 500 AS fans_uid", "id % 2 AS atten_uid", "'20260131' AS dt")
    counts = A.follower_counts(follows)
    assert ", 100), REPARTITION_BY_NUM" in plan_of(counts)
    assert {tuple(r) for r in counts.collect()} == {(0, 250, 500), (1, 250, 500)}


def test_tag_lists_are_dealt_into_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(A, "LISTS_PER_TASK", 10)
    lists = A.snapshot_tags(spark.range(1000).selectExpr("id % 500 AS uid", "'a:1,b:2' AS tags", "'working' AS dt"))
    assert ", 100), REPARTITION_BY_NUM" in plan_of(lists) and lists.count() == 500
