import hashlib
import math
import random

import numpy as np
import pytest

from fanlens.llm.centroid_clustering import Axes, cluster, nearest
from tests.llm.helpers import folder

SCHEMA = "vec_id bigint, embedding array<double>"


def plain(rows, k, rounds, width):
    ok = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
          if i is not None and v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(ok, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]
    for last in [False] * rounds + [True]:
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in ok]
        if not last:
            for n in range(len(centroids)):
                own = [v for (_, v), (_, m) in zip(ok, near) if m == n]
                if own:
                    centroids[n] = [sum(col) // len(own) for col in zip(*own)]
    return sorted((i, n, d, centroids[n]) for (i, _), (d, n) in zip(ok, near))


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_equals_plain_rounds(spark, spread):
    rng = random.Random(1)
    middles = [[rng.gauss(0, 1) / (j + 1) for j in range(8)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, spread) for x in rng.choice(middles)]) for i in range(400)]
    rows += [(i, [0.25] * 8) for i in range(400, 600)] + [(3, [0.5] * 8)]  # a third of equal vectors, a repeated id
    rows += [(700, None), (701, []), (702, [1.0] * 7), (703, [None] + [1.0] * 7), (704, [float("nan")] * 8),
             (705, [float("inf")] * 8), (None, [1.0] * 8), (706, [1e4] * 8)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as v", "3 as cluster", "4 as centroid")
    out = cluster(df, folder(spark), k=12, rounds=5, width=8)
    assert sorted(map(tuple, out.collect())) == plain(rows, 12, 5, 8)


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, cluster(df, folder(spark), width=2).collect())) == plain(rows, 40, 5, 2)
    assert cluster(df.limit(0), folder(spark), width=2).collect() == []


def test_bound_never_hides_the_nearest():
    rng = np.random.default_rng(2)
    rows, centroids = rng.integers(-300, 300, (500, 16)), rng.integers(-300, 300, (30, 16))
    turn = np.linalg.qr(rng.normal(size=(16, 16)))[0][:, :5]
    axes = Axes(rng.normal(size=16), turn)
    best, distance = nearest(rows, *axes.rotated(rows.astype(float)), centroids, axes)
    true = np.square(rows[:, None] - centroids).sum(axis=2)
    assert (best == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()
