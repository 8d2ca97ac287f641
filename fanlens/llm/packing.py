"""Packing tokenised documents into training sequences by vector best fit.

Every sequence has several capacities: tokens, documents, and attention cost (the sum of squared
piece lengths, as pieces attend only to themselves). Pieces are placed longest first into the open
sequence that suits them best under every capacity, or into a new one.

Placing needs only lengths, so the tokens themselves are never shuffled. Pieces are dealt at random
into groups of about GROUP pieces, each packed in one task; a group wastes a part of one sequence."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.bpe import library_encoding
from fanlens.llm.components import written
from fanlens.llm.text import chunks

GROUP = 20_000


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence. ``rule`` picks among the open sequences that can take a piece:
    ``norm`` the one with the smallest weighted norm of what stays free, ``dot`` the one whose free
    shares point most in the direction of the piece's demands. ``weights``: tokens, documents, cost."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.5, 0.5)
    rule: str = "norm"


def pieces(text: Column, ranks: str, tokens: int = 2048, end: int = 0) -> Column:
    """``array<struct<piece, start, length, ids_crc32>>``: a text's ids and the id ``end``, in pieces
    of ``tokens``, of which only the first may be shorter. NULL and empty texts have just ``end``."""

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    def run(col: pa.Array) -> pa.Array:
        ends, start, length, piece, crc = [0], [], [], [], []
        last, encode = np.array([end], "<u4").tobytes(), library_encoding(ranks).encode_ordinary
        for part in chunks(col):
            for text in part:
                ids = memoryview(np.array(encode(text), "<u4").tobytes() + last)
                n = len(ids) // 4
                cuts = [0, *range(n % tokens or tokens, n + 1, tokens)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
                ends.append(len(piece))
        cols = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.StructArray.from_arrays(cols, ["piece", "start", "length", "ids_crc32"]))

    return run.asNondeterministic()(text)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. A piece that exceeds a capacity by itself (in
    documents or cost) gets a sequence of its own."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights) / limits
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, number = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64)
    n_open = n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths[order[-1]] if len(order) else 0
    for i in order.tolist():
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        left = free[:n_open] - need
        fits = np.flatnonzero((left[:, 0] >= 0) & (left[:, 1] >= 0) & (left[:, 2] >= 0))
        if len(fits):
            if capacity.rule == "dot":
                k = fits[np.argmax((free[fits] * weights) @ (need / limits))]
            else:
                k = fits[np.argmin((np.square(left[fits] * weights)).sum(axis=1))]
        else:
            k, n_open = n_open, n_open + 1
            free[k], number[k] = limits, n_bins
            n_bins += 1
        bins[i], offsets[i] = number[k], capacity.tokens - free[k, 0]
        free[k] -= need
        if free[k, 0] < shortest or free[k, 1] < 1:  # full: the last open one takes its place
            n_open -= 1
            free[k], number[k] = free[n_open], number[n_open]
    return bins, offsets


def pack(items: DataFrame, keys: list[str], capacity: Capacity | None = None, length: str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: places without gaps in as few sequences as best
    fit finds. ``keys`` are integer columns that spread the rows; lengths must lie between 1 and
    ``capacity.tokens``, else the job fails. Existing columns of the two names are replaced."""
    capacity = capacity or Capacity()
    items = items.drop("sequence_id", "offset")
    groups = max(1, round(items.count() / GROUP))
    columns = items.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        sizes = rows[length].to_numpy()
        if sizes.min() < 1 or sizes.max() > capacity.tokens:
            raise ValueError(f"lengths must lie between 1 and {capacity.tokens}")
        bins, offsets = best_fit(sizes, capacity)
        rows = rows.select(columns)
        return (rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
                .append_column("offset", pa.array(offsets)))

    group = F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("packing group")
    return items.groupBy(group).applyInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, ranks: str, folder: str, capacity: Capacity | None = None, end: int = 0) -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Documents are cut only where they are longer than a sequence. Rows without text take
    one token, repeated rows each get places of their own, and other columns are ignored."""
    capacity = capacity or Capacity()
    cut = docs.select("doc_id", F.explode(pieces(F.col("text"), ranks, capacity.tokens, end)).alias("p"))
    return pack(written(cut.select("doc_id", "p.*"), f"{folder}/pieces"), ["doc_id", "piece"], capacity)
