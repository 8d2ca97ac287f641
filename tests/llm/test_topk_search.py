import math
import random

import pytest

from fanlens.llm import topk_search
from fanlens.llm.topk_search import search


def plain(rows, k, modulus):
    ok = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in ok.items():
        if q % modulus == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok.items() if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("block, step", [(16384, 1024), (64, 16)])
def test_equals_all_products(spark, monkeypatch, block, step):
    for name, value in (("BLOCK", block), ("STEP", step), ("LEADERS", 20)):
        monkeypatch.setattr(topk_search, name, value)
    rng = random.Random(block)
    rows = [(i, [rng.gauss(0, 1) * rng.choice([0.1, 1, 1, 3]) / (j + 1) for j in range(12)]) for i in range(700)]
    rows += [(i, [0.5] * 12) for i in range(700, 900)]  # a third of equal vectors
    rows += [(900, None), (901, [1.0, None] * 6), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11), (905, []), (910, [9.0, -2.0]),
             (920, [0.0] * 12), (930, [-1e6] * 12)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as id", "2 as v", "3 as length", "4 as score")
    assert sorted(map(tuple, search(df, "vec_id % 10 = 0").collect())) == plain(rows, 5, 10)
    assert sorted(map(tuple, search(df.union(df), "vec_id % 50 = 0", k=3).collect())) == plain(rows, 3, 50)


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0]), (None, [5.0])], "vec_id bigint, embedding array<float>")
    assert sorted(map(tuple, search(df, "vec_id = 0").collect())) == [(0, 1, 1, 131072), (0, 2, 2, -65536)]
    assert search(df.limit(0), "true").collect() == [] and search(df, "false").collect() == []
