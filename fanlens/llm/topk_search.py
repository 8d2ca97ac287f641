"""Exact search for the vectors with the highest inner products.

Vectors are dealt into blocks by length, the longest first. In a block they are processed by
descending length. All are rotated by the singular vectors of a sample, so that the first dimensions
hold most of an inner product; the Cauchy-Schwarz inequality bounds what the rest can add. A pair is
computed in full only if its bound reaches the query's k-th best score so far, and a block is sent to
a query only if the lengths allow it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanlens.session import written

BLOCK = 16_384
STEP = 1024
LEADERS = 1024
BANDS = 16


def _matrix(col: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = col.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def top_scores(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
               turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query number, id, score`` of each query's k best rows other than its own; those that score
    below the query's floor may be missing."""
    lengths = np.sqrt(np.square(rows.astype(np.float64)).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    rows, ids, lengths = rows[order], ids[order], lengths[order]
    own = np.sqrt(np.square(queries.astype(np.float64)).sum(axis=1))
    head = max(1, rows.shape[1] // 4)
    turned, seen = queries @ turn, rows @ turn
    rest = [np.sqrt(np.square(x[:, head:]).sum(axis=1)) for x in (turned, seen)]
    exact = not len(rows) or not len(own) or own.max() * lengths[0] < 2.0 ** 52
    best = [np.zeros(0, np.int64)] * 3
    floors = floors.astype(np.float64)
    for a in range(0, len(rows), STEP):
        b = min(a + STEP, len(rows))
        slack = 1 + 1e-9 * own * lengths[a]
        live = np.flatnonzero(own * lengths[a] + slack >= floors)
        if not len(live):
            break
        bound = turned[live, :head] @ seen[a:b, :head].T + np.outer(rest[0][live], rest[1][a:b])
        q, c = np.nonzero(bound + slack[live, None] >= floors[live, None])
        if exact and len(q) > 0.02 * bound.size:  # a full product costs less than picking the pairs
            score = (queries[live].astype(np.float64) @ rows[a:b].T.astype(np.float64))[q, c].astype(np.int64)
        else:
            score = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", queries[live[q[i:i + 65536]]], rows[a + c[i:i + 65536]])
                                                             for i in range(0, len(q), 65536))])
        q, c = live[q], a + c
        keep = (score >= floors[q]) & (ids[c] != query_ids[q])
        q, c, score = (np.concatenate([x, y[keep]]) for x, y in zip(best, (q, ids[c], score)))
        order = np.lexsort((c, -score, q))
        q, c, score = q[order], c[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        full = place == k - 1
        floors[q[full]] = np.maximum(floors[q[full]], score[full])
        best = [x[place < k] for x in (q, c, score)]
    return best[0], best[1], best[2]


def search(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that meets the SQL condition ``is_query``, the
    k rows with the highest inner products of ``floor(scale * x)``, ties to the smaller id.

    A row is never its own result. Rows without id, without vector, or with a component that is NULL or
    not finite take no part. A shorter vector counts as ending in zeros. Of rows that repeat an id the
    smallest vector counts. Scores must fit 64 bits. With fewer than k other rows, all are returned."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clean = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    whole = clean.select(F.col(id_col).cast("bigint").alias("id"), F.expr(is_query).alias("query"),
                         F.transform(x, lambda v: F.floor(v * scale)).alias("v"))
    whole = whole.groupBy("id").agg(F.min("v").alias("v"), F.max("query").alias("query"))
    whole = written(whole.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))),
                    "prepared_vectors")

    # A bounded number of the longest vectors gives the rotation and a floor for every query's score.
    leaders = whole.select("id", "v", "length").orderBy(F.desc("length"), "id").limit(LEADERS).toArrow()
    width = max([1, *(len(v) for v in leaders["v"])], default=1)
    width = max(width, whole.agg(F.max(F.size("v"))).first()[0] or 1)
    known, known_ids = _matrix(leaders["v"], width), leaders["id"].to_numpy()
    turn = np.linalg.svd(known.astype(np.float64), full_matrices=True)[2].T if len(known) else np.eye(width)

    @F.arrow_udf("bigint")
    def floor(ids: pa.Array, own: pa.Array) -> pa.Array:
        found = np.full(len(ids), -(1 << 62), np.int64)
        q, _, score = top_scores(_matrix(pa.chunked_array([own]), width), ids.to_numpy(), found, known, known_ids, k, turn)
        last = np.arange(len(q)) - np.searchsorted(q, q) == k - 1
        found[q[last]] = score[last]
        return pa.array(found)

    # Bands of lengths, from the longest; a band of many rows is dealt into blocks by id.
    edges = sorted(set(whole.approxQuantile("length", [i / BANDS for i in range(1, BANDS)], 0.01)))
    band = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e <= F.col("length")))
    banded = whole.withColumn("band", band)
    sizes = banded.groupBy("band").agg(F.count("*"), F.max("length"), F.count_if("query")).collect()
    parts = max(1, -(-sum(r[3] for r in sizes) // BLOCK))
    blocks = {r[0]: -(-r[1] // BLOCK) for r in sizes}
    dealt = F.array(*(F.lit(blocks.get(i, 1)) for i in range(len(edges) + 1)))
    rows = banded.select(F.col("id").alias("row"), F.col("v").alias("values"), F.col("band").alias("row_band"),
                         F.pmod(F.xxhash64("id"), dealt[F.col("band")]).cast("int").alias("row_block"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("row_part"))
    lengths = F.array(*(F.struct(F.lit(r[0]).alias("band"), F.lit(float(r[2])).alias("most"), F.lit(blocks[r[0]]).alias("blocks")) for r in sizes))
    if not sizes:
        lengths = F.array().cast("array<struct<band: int, most: double, blocks: int>>")
    asked = (whole.where("query").withColumn("floor", floor.asNondeterministic()("id", "v"))
             .select("*", F.inline(lengths)).where(F.col("length") * F.col("most") * (1 + 1e-9) + 1 >= F.col("floor"))
             .select("id", "v", "floor", "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                     F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")))

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = left["id"].to_numpy()
        q, found, score = top_scores(_matrix(left["v"], width), ids, left["floor"].to_numpy(), _matrix(right["values"], width),
                                     right["row"].to_numpy(), k, turn)
        return pa.table({"query_id": ids[q], "vec_id": found, "score": score})

    found = asked.groupBy("part", "band", "block").cogroup(rows.groupBy("row_part", "row_band", "row_block")).applyInArrow(
        cell, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
