import random

import pytest
from pyspark.sql import functions as F

from fanlens.llm.url_filter import judge, parts, publish, unwanted_hosts


def plain(url, rules):
    host, path = parts(url)
    fits = [r for r in rules for h, s, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith(s + p)]
    best = max(fits, key=lambda r: (len(r), r.index("/")), default=None)
    return host, path, best, rules.get(best, "allow")


@pytest.mark.parametrize("digest", [None, lambda text: len(text) % 3])
def test_equals_trying_every_rule(spark, digest):
    rng = random.Random(1)
    host = lambda: ".".join(rng.choices(["a", "b", "com", "org"], k=rng.randint(1, 4)))
    path = lambda: "".join(rng.choices(["/", "a", "en", "1"], k=rng.randint(0, 4)))
    rules = {f"{host()}/{path()}": rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [None, "", "a.com/x", "http://", "://a.com/", "http://A.COM/a?x=/#/", "http://com#/a", "ftp://é.org/é", "http://a.b/" + "a" * 100_000]
    urls += [f"https://{host().upper()}/{path()}{rng.choice(['', '?q=1', '#f'])}" for _ in range(500)]
    options = {"digest": digest} if digest else {}
    df = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    rows = df.select("id", judge(F.col("url"), publish(spark, rules, **options), **options).alias("j")).collect()
    assert {r.id: tuple(r.j) for r in rows} == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_no_rules_no_rows_and_bad_rules(spark):
    df = spark.createDataFrame([("http://x.y/z",)], "url string")
    none = publish(spark, {})
    assert tuple(df.select(judge(F.col("url"), none, "block")).first()[0]) == ("x.y", "/z", None, "block")
    assert df.limit(0).select(judge(F.col("url"), none)).collect() == []
    with pytest.raises(ValueError):
        publish(spark, {"x.y": "allow"})
    with pytest.raises(ValueError):
        publish(spark, {"x.y/": None})
    with pytest.raises(ValueError, match="more than 40"):
        publish(spark, {"x.y/": "allow", "x.z/": "block"}, most_bytes=40)


def test_a_table_of_rules_with_repeats(spark):
    table = spark.createDataFrame([("x.y/", "allow"), ("x.y/", "block"), ("x.y/a", "allow"), ("x.y/a", "allow")], "rule string, verdict string")
    urls = spark.createDataFrame([("http://x.y/b",), ("http://x.y/ab",)], "url string")
    assert [r.j.verdict for r in urls.select(judge(F.col("url"), publish(spark, table)).alias("j")).collect()] == ["block", "allow"]


def test_unwanted_hosts_by_whole_words(spark):
    urls = [None, "", "casino", "http://", "http://Casino.Example/a", "https://casino.example/b?x", "http://my-bet.example", "http://better.example/bet",
            "a://b.c/://poker.d", "http://essex.example/sex"]
    found = unwanted_hosts(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert sorted(map(tuple, found)) == [("casino.example/", "block"), ("my-bet.example/", "block")]
