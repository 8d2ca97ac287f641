import random

from fanlens.llm.components import connected_components
from tests.llm.helpers import folder


def test_paths_stars_loops_and_nulls(spark):
    rng = random.Random(1)
    names = list(range(300))
    rng.shuffle(names)
    edges = [(names[i], names[i + 1]) for i in range(99)] + [(names[100], names[i]) for i in range(101, 200)]
    edges += [(names[200], names[201]), (names[201], names[200]), (names[250], names[250]), (None, names[251])]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    want = {n: min(g) for g in (names[:100], names[100:200], names[200:202]) for n in g}
    assert {r[0]: r[1] for r in connected_components(df, "a", "b", folder(spark)).collect()} == want
    assert connected_components(df.limit(0), "a", "b", folder(spark)).count() == 0
