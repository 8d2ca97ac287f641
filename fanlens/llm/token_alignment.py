"""Alignment of two tokenizers over the same texts: where their tokens end together, and which tokens go together.

Texts are shuffled by their full content, so that each distinct one is tokenised and aligned once. What it
adds to the corpus counts is weighted by its number of copies, and every copy gets the result.

Two tokens are linked when they end at the same byte. One of them then is the end of the other, so there
are at most as many linked pairs as all entries of both vocabularies have bytes. That bounds the table of
pair counts, which every task gets."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.bpe import library_encoding, read_ranks
from fanlens.llm.components import written
from fanlens.llm.text import CHUNK, chunks

LINKS = 1 << 18


class Aligner:
    """Both tokenizers, and for each id its bytes and its decimal number with what follows it in a group."""

    def __init__(self, ranks: str, pieces: str):
        self.encode = library_encoding(ranks).encode_ordinary
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        tokens = read_ranks(ranks)
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[list(tokens.values())] = [len(t) for t in tokens]
        count = self.model.get_piece_size()
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.model.id_to_piece, range(count)))]
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        self.a_names = np.array([f"{i}{c}" for i in range(len(self.a_sizes)) for c in ",|"], object)
        self.b_names = np.array([f"{i}{c}" for i in range(count) for c in ",;"], object)

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Per text: numbers of tokens, groups as text, and ``ends`` for ``a`` and ``b``, the linked ids of all texts."""
        a, b = [], []
        for text in texts:  # lists of a long text's ids are large: one at a time
            ids = self.model.encode(text)
            same = text and b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + text.encode()
            b.append(np.array(ids if same else [], np.int32))
            del ids
            a.append(np.array(self.encode(" " + text) if same else [], np.int32))
        n_a, n_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
        a, b = np.concatenate(a), np.concatenate(b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        marks = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] |= 2
        a_last, b_last = marks[a_ends] == 3, marks[b_ends] == 3
        # Every group is written as its tokens of a, then those of b.
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.append(0, b_stops)[np.cumsum(a_last) - a_last]] = self.a_names[2 * a + a_last]
        names[np.arange(len(b)) + a_stops[np.cumsum(b_last) - b_last]] = self.b_names[2 * b + b_last]
        places = np.cumsum(np.append(0, n_a + n_b))
        return {"n_a": n_a, "n_b": n_b, "a": a[a_last], "b": b[b_last], "ends": np.searchsorted(a_stops, np.cumsum(np.append(0, n_a)), side="right"),
                "groups": ["".join(names[i:j].tolist())[:-1] for i, j in zip(places[:-1], places[1:])]}


@functools.cache
def aligner(ranks: str, pieces: str) -> Aligner:
    """One per pair of files and Python worker."""
    return Aligner(ranks, pieces)


def align_texts(texts: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Per row of ``texts`` (key, copies, text): the numbers of tokens ``n_a`` and ``n_b``, the linked ids ``a`` and
    ``b``, and ``groups``, the tokens between common ends as ``a1,a2|b1;a3|b2,b3``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(ranks, pieces)
        for batch in batches:
            at = 0
            for part in chunks(batch["text"], CHUNK // 4):  # tokens and their names take far more room than text
                found = both.align(part)
                ends = pa.array(found["ends"].astype(np.int32))
                links = [pa.ListArray.from_arrays(ends, pa.array(found[c].astype(np.int32))) for c in "ab"]
                yield pa.record_batch([batch["key"].slice(at, len(part)), batch["copies"].slice(at, len(part)), pa.array(found["n_a"]),
                                       pa.array(found["n_b"]), *links, pa.array(found["groups"], pa.string())],
                                      ["key", "copies", "n_a", "n_b", "a", "b", "groups"])
                at += len(part)

    return texts.select("key", "copies", "text").mapInArrow(
        run, "key binary, copies bigint, n_a bigint, n_b bigint, a array<int>, b array<int>, groups string")


def _pairs(a: pa.Array, b: pa.Array) -> np.ndarray:
    return a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy()


def _added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, np.int64)
    return pairs[first], np.add.reduceat(counts, first) if len(pairs) else counts


def _slices(col: pa.Array) -> Iterator[slice]:
    """Rows of the list column in runs of about LINKS values."""
    ends = np.append(0, np.cumsum(col.value_lengths().to_numpy(zero_copy_only=False)))
    at = 0
    while at < len(col):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + LINKS, side="right")) - 1)
        yield slice(at, stop)
        at = stop


def pair_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs (``a << 32 | b``), sorted, and how many links of the corpus each has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in _slices(batch["a"]):
                a, b, copies = (batch[c][part] for c in ("a", "b", "copies"))
                new = _added(_pairs(a, b), np.repeat(copies.to_numpy(), a.value_lengths().to_numpy(zero_copy_only=False)))
                total = _added(*map(np.concatenate, zip(total, new)))
        yield pa.record_batch({"pair": total[0], "links": total[1]})

    counts = (aligned.select("copies", "a", "b").mapInArrow(count, "pair bigint, links bigint")
              .groupBy("pair").agg(F.sum("links").alias("links")).orderBy("pair").toArrow())
    return counts["pair"].to_numpy(), counts["links"].to_numpy()


def measures(a: Column, b: Column, pairs: np.ndarray, counts: np.ndarray) -> Column:
    """``struct<n_best, count_sum>`` of a text's links: those whose count is the highest of their b token, and
    the sum of their counts."""
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, counts)

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for part in _slices(a):
            own = _pairs(a[part], b[part])
            count = counts[np.searchsorted(pairs, own)]
            ends = np.append(0, np.cumsum(a[part].value_lengths().to_numpy(zero_copy_only=False)))
            sums = [np.append(0, np.cumsum(x)) for x in (count == most[own & 0xFFFFFFFF], count)]
            out.append(np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums]))
        best, total = np.concatenate([np.zeros((2, 0), np.int64), *out], axis=1)
        return pa.StructArray.from_arrays([pa.array(best), pa.array(total)], ["n_best", "count_sum"])

    return run.asNondeterministic()(a, b)


def align(docs: DataFrame, folder: str, ranks: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
          groups: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and
    ``groups``, of which only what the given function makes of it is kept.

    Tokenizer a is a byte-level rank file and gets a blank before each text; b is a sentencepiece model, which
    adds that blank itself. Special tokens are ordinary text. NULL and empty texts, and those that b does not
    give back byte by byte, have no tokens: numbers are 0 and ``groups`` is made of ''. Repeated rows each get
    the result and count each time. Other columns are ignored. ``folder`` must be new and shared."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("key")
    distinct = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    aligned = written(align_texts(distinct, ranks, pieces).withColumn("groups", groups(F.col("groups"))), f"{folder}/aligned")
    found = aligned.select("key", "n_a", "n_b", F.size("a").cast("bigint").alias("n_links"), "groups",
                           measures(F.col("a"), F.col("b"), *pair_counts(aligned)).alias("m"))

    def number(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).alias(name.split(".")[-1])

    return rows.select("id", key).join(found, "key", "left").select(
        F.col("id").alias(id_col), number("n_a"), number("n_b"), number("n_links").alias("n_groups"), number("n_links"),
        number("m.n_best"), number("m.count_sum"), F.coalesce("groups", groups(F.lit(""))).alias("groups"))
