"""Exact k-means rounds over integer vectors, with most distances ruled out by a cheap bound.

Every vector is rotated to its principal axes once. Its leading coordinates and the length of the rest
are stored beside it. The distance of the leading coordinates plus the squared difference of the two
rests can't exceed the true distance, so a centroid is computed in full, in integers, only if this bound
does not exceed the distance of the most promising one. Results are those of a plain comparison."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.components import written

#: The leading axes hold at least this share of the variance.
LEADING = 0.6


def _matrix(col: pa.Array, width: int, kind: type) -> np.ndarray:
    return col.flatten().to_numpy().astype(kind, copy=False).reshape(-1, width)


@dataclass(frozen=True)
class Axes:
    """Leading principal axes as columns, and the point they start from."""

    middle: np.ndarray
    turn: np.ndarray

    def rotated(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of what they leave out."""
        away = rows - self.middle
        head = away @ self.turn
        return head, np.sqrt(np.maximum(np.square(away).sum(axis=1) - np.square(head).sum(axis=1), 0))


def nearest(rows: np.ndarray, head: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each row's nearest centroid, ties to the smaller number."""
    own, left = axes.rotated(centroids.astype(np.float64))
    sizes = np.square(head).sum(axis=1) + np.square(rest), np.square(own).sum(axis=1) + np.square(left)
    bound = np.maximum(sizes[0][:, None] + sizes[1] - 2 * (head @ own.T) - 2 * np.outer(rest, left), 0)
    first = bound.argmin(axis=1)
    least = np.square(rows - centroids[first]).sum(axis=1)
    # Rounding may lift a bound by a tiny part of the sizes it is made of.
    near = bound <= (least + 1e-9 * (sizes[0] + sizes[1].max()) + 1e-6)[:, None]
    found = np.full(bound.shape, np.iinfo(np.int64).max)
    found[np.arange(len(rows)), first] = least
    near[np.arange(len(rows)), first] = False
    for c in np.flatnonzero(near.any(axis=0)):
        at = np.flatnonzero(near[:, c])
        found[at, c] = np.square(rows[at] - centroids[c]).sum(axis=1)
    best = found.argmin(axis=1)
    return best, found[np.arange(len(rows)), best]


def _axes(kept: DataFrame, width: int) -> Axes:
    """Principal axes of all vectors, from sums that every task adds up for itself."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.ones((len(batch), width + 1))
            rows[:, :width] = _matrix(batch.column(0), width, np.float64)
            total += rows.T @ rows
        yield pa.record_batch({"place": np.arange(total.size), "total": total.reshape(-1)})

    sums = kept.select("v").mapInArrow(moments, "place bigint, total double").groupBy("place").agg(F.sum("total")).toArrow()
    total = np.zeros((width + 1) ** 2)
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    total = total.reshape(width + 1, width + 1)
    middle = total[-1, :width] / max(total[-1, -1], 1)
    values, vectors = np.linalg.eigh(total[:width, :width] / max(total[-1, -1], 1) - np.outer(middle, middle))
    held = np.cumsum(np.maximum(values[::-1], 0))
    lead = min(width, int(np.searchsorted(held, LEADING * held[-1])) + 1)
    return Axes(middle, np.ascontiguousarray(vectors[:, ::-1][:, :lead]))


def cluster(vectors: DataFrame, folder: str, k: int = 40, rounds: int = 5, seed: int = 2, width: int = 64, scale: int = 256,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, cluster, distance, centroid`` of every vector, as ``floor(scale * x)`` in integers.

    The first centroids are the k vectors with the smallest SHA-256 of ``seed:id``. Each round assigns all
    vectors to their nearest centroid (squared distance, ties to the smaller number) and moves every
    centroid that has vectors to the floor of their mean. ``distance`` is to the final centroid.

    Rows without id, and vectors that are NULL, have another length than ``width`` or hold a component that is
    NULL or not finite are left out. Repeated rows count each time. With fewer than k vectors all are first
    centroids. Other columns are ignored. Squared distances must fit 62 bits. ``folder`` must be new and shared."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) == width) & finite).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("v"))
    axes = _axes(kept, width)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, rest = axes.rotated(_matrix(batch["v"], width, np.float64))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * head.shape[1])
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(head.reshape(-1))), pa.array(rest)],
                                  ["id", "v", "head", "rest"])

    kind = kept.schema["id"].dataType.simpleString()
    rows = written(kept.mapInArrow(rotate, f"id {kind}, v array<bigint>, head array<double>, rest double"), f"{folder}/rotated")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    centroids = np.array([r.v for r in rows.select("id", "v").orderBy(order, "v").limit(k).collect()], np.int64).reshape(-1, width)

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        v, head = _matrix(batch["v"], width, np.int64), _matrix(batch["head"], axes.turn.shape[1], np.float64)
        return v, *nearest(v, head, batch["rest"].to_numpy(), centroids, axes)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            v, best, _ = assigned(batch)
            np.add.at(total[:, :width], best, v)
            total[:, width] += np.bincount(best, minlength=len(centroids))
        yield pa.record_batch({"place": np.arange(total.size), "total": total.reshape(-1)})

    for _ in range(rounds if len(centroids) else 0):
        added = rows.mapInArrow(sums, "place bigint, total bigint").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()
        total = {place: int(value) for place, value in added}
        moved = centroids.copy()
        for c in range(len(centroids)):
            if count := total.get(c * (width + 1) + width):
                moved[c] = [total[c * (width + 1) + i] // count for i in range(width)]
        centroids = moved

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assigned(batch)
            yield pa.record_batch([batch["id"], pa.array(best.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    centres = F.array(*(F.array(*map(F.lit, c.tolist())) for c in centroids)).cast("array<array<bigint>>")
    return rows.mapInArrow(places, f"id {kind}, cluster int, distance bigint").select(
        F.col("id").alias(id_col), "cluster", "distance", centres[F.col("cluster")].alias("centroid"))
