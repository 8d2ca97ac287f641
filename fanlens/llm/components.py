"""Connected components of a graph given as an edge table, by alternating star contractions.

Each round points every node at its smallest neighbour, so paths shrink geometrically and the
table never holds more than one row per edge. Rounds are written to the shared folder: a lost
executor costs the tasks of one round, and the driver sees two numbers per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def connected_components(edges: DataFrame, a: str, b: str, folder: str) -> DataFrame:
    """``node, component``: every node with an edge to another one, and the smallest node it reaches.

    Repeated edges, loops and edges with a NULL end change nothing. ``folder`` must be new."""
    stars = written(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(),
                    f"{folder}/round-0")
    before, n = _state(stars), 0
    while before[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        n += 1
        stars = written(small.union(least.select("u", F.col("m").alias("v"))).distinct(), f"{folder}/round-{n}")
        now = _state(stars)
        if now == before:
            break
        before = now
    return stars.union(stars.select("v", "v")).distinct().toDF("node", "component")
