"""Exact similarity join of documents on word n-grams (Jaccard), down to connected groups.

Token-combination prefixes find the candidates. All tokens (n-gram hashes) share one order: rare ones
first, then the rest. Of two sets that are similar enough, the first tokens they have in common lie near
the start of both, so only a prefix of each set is indexed.

1. Tokens are counted over all documents; those in very many sets are common.
2. A set with enough rare tokens indexes each token of its prefix by itself. Two such sets are candidates
   if they share as many of these tokens as similar sets must (prefixes are extended for that by
   ``1 / EXTENSION`` of the set). A passage that unrelated documents share is too small a part of them.
3. The prefix of any other set reaches into the common tokens, where single tokens would find far too much.
   Such a set indexes combinations instead: its tokens are dealt by hash into more classes than similar
   sets may have differences, so at least one class agrees; the key of a class combines all its tokens.
4. Candidates give coarse groups that no link leaves. Their documents are compared in blocks, and a pair
   that is connected already is not compared again, so a group of n copies yields about n links.
5. The links' connected components are the result."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.components import connected_components, written
from fanlens.llm.text import Words, chunks, mix

BLOCK_TOKENS = 1 << 20
SPARE = 1
SKETCH_WORDS = 8
EXTENSION = 20
#: A token in more sets than this is common.
COMMON = 32
#: Most common tokens sent to the executors (16 MB). If there are more, only the most frequent ones count as
#: common, which costs time but changes no result.
MOST_COMMON = 1 << 21
PAIRED_ROWS = 1 << 18


def ngram_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes per text; a text with fewer words is one n-gram, one without
    words has none."""
    words = Words(texts, fold=True)
    grams, out = words.windows(size), []
    for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
        if hi - lo >= size:
            out.append(np.unique(grams[lo:hi - size + 1]))
        elif hi > lo:
            whole = mix(words.hashes[lo:hi] + np.arange(hi - lo, dtype=np.uint64))
            out.append(mix(whole.sum(keepdims=True) + np.uint64(hi - lo)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


class Bands:
    """Ranges of set sizes and the number of token classes that each needs.

    Sets link when ``100 * common >= percent * union``. Then the smaller has at least ``percent``
    of the larger one's size, and together they hold at most
    ``(100 - percent) / (100 + percent)`` of their summed sizes outside their common part."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]
        while self.lows[-1] < 1 << 40:
            low = self.lows[-1]
            self.lows.append(max(low * 3 // 2, -(-low * 100 // percent), low + 1))

    def _classes(self, band: int) -> int:
        most = self.lows[band + 1] - 1
        both = most + most * 100 // self.percent
        return both * (100 - self.percent) // (100 + self.percent) + 1 + SPARE

    def of(self, size: int) -> list[tuple[int, int]]:
        """(band, classes) in which a set of this size meets all that can link with it."""
        band = int(np.searchsorted(self.lows, size, side="right")) - 1
        down = band > 0 and -(-size * self.percent // 100) < self.lows[band]
        return [(k, self._classes(k)) for k in ([band, band - 1] if down else [band])]


def _keys(tokens: np.ndarray, bands: Bands) -> np.ndarray:
    """One key per token class. With at most SPARE empty classes, a similar set still agrees in
    one that isn't empty, so the empty ones are left out."""
    n, out = len(tokens), []
    if n * (100 - bands.percent) < bands.percent:
        return np.zeros(0, np.int64)  # so small a set links only with its equals
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(tokens ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1:])
    for band, classes in bands.of(n):
        width = (1 << 64) // classes
        cuts = np.zeros(classes + 1, np.int64)
        cuts[1:-1] = np.searchsorted(tokens, np.arange(1, classes, dtype=np.uint64) * np.uint64(width))
        cuts[-1] = n
        key = mix((sums[cuts[1:]] - sums[cuts[:-1]]) + np.arange(classes, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                  + np.uint64(band + 1))
        full = cuts[1:] > cuts[:-1]
        out.append(key[full] if classes - int(full.sum()) <= SPARE else key)
    return np.concatenate(out).view(np.int64)


class Prefixes:
    """How much of a set is indexed by single tokens.

    Sets of n tokens that link have at least ``percent`` of n in common, so the first k common tokens are
    among the first ``n - percent of n + k`` of each."""

    def __init__(self, percent: int):
        self.percent = percent
        share = (100 - percent) / 100 + 1 / EXTENSION
        #: Rare tokens have smaller hashes than this; half as many again as most sets need.
        self.limit = np.uint64(min(1.0, 1.5 * share) * ((1 << 64) - (1 << 12)))

    @staticmethod
    def shared(n: np.ndarray) -> np.ndarray:
        """Tokens that a set of n tokens must share with a larger one to be its candidate."""
        return 1 + n // EXTENSION

    def low(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:np.searchsorted(tokens, self.limit)]

    def of(self, tokens: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, bool]:
        """The rare tokens of the prefix, and whether they are all of it."""
        n, low = len(tokens), self.low(tokens)
        if n * (100 - self.percent) < self.percent:
            return low[:0], True  # so small a set links only with its equals
        if len(common):
            low = low[common[np.minimum(np.searchsorted(common, low), len(common) - 1)] != low]
        length = n + -n * self.percent // 100 + int(self.shared(n))
        return low[:length], len(low) >= length


def _arrays(parts: list[np.ndarray]) -> pa.Array:
    ends = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=ends[1:])
    flat = np.concatenate([np.zeros(0, np.int64), *(x.view(np.int64) for x in parts)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _common(texts: DataFrame, folder: str, size: int, percent: int) -> np.ndarray:
    """The tokens, sorted, that more than COMMON texts hold; MOST_COMMON at most."""
    prefixes = Prefixes(percent)

    @F.arrow_udf("array<bigint>")
    def low(col: pa.Array) -> pa.Array:
        return _arrays([prefixes.low(s) for part in chunks(col) for s in ngram_sets(part, size)])

    counts = written(texts.select(F.explode(low.asNondeterministic()("text")).alias("token")).groupBy("token").count()
                     .where(F.col("count") > COMMON), f"{folder}/common")
    levels = counts.groupBy(F.floor(F.log2("count")).alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, 0
    for level, number in levels:
        total += number
        if total > MOST_COMMON:
            least = 1 << (level + 1)
            break
    found = counts.where(F.col("count") >= least).select("token").toArrow()["token"].to_numpy()
    return np.sort(found.view(np.uint64))


def _signed(texts: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """id, n (set size), two halves of a digest of the set, its rare prefix tokens and its combinations."""
    bands, prefixes = Bands(percent), Prefixes(percent)
    shared = texts.sparkSession.sparkContext.broadcast(common)

    @F.arrow_udf("struct<n: bigint, d1: bigint, d2: bigint, tokens: array<bigint>, keys: array<bigint>>")
    def sign(col: pa.Array) -> pa.Array:
        n, d1, d2, rare, keys = [], [], [], [], []
        for part in chunks(col):
            for tokens in ngram_sets(part, size):
                n.append(len(tokens))
                d1.append(mix(tokens).sum(dtype=np.uint64))
                d2.append(mix(tokens ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64))
                prefix, whole = prefixes.of(tokens, shared.value)
                rare.append(prefix)
                keys.append(prefix[:0] if whole else _keys(tokens, bands))
        halves = [pa.array(np.array(d, np.uint64).view(np.int64)) for d in (d1, d2)]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *halves, _arrays(rare), _arrays(keys)],
                                          ["n", "d1", "d2", "tokens", "keys"])

    return texts.select("id", sign.asNondeterministic()("text").alias("s")).select("id", "s.*")


def _sharing(signed: DataFrame, percent: int) -> DataFrame:
    """Candidates a, b (digests): sets that share enough of their rare prefix tokens."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, rows = [], 0

        def paired(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal rest, rows
            token, d1, n = (np.concatenate(x) for x in zip(*rest))
            stop = len(token) if last else int(np.searchsorted(token, token[-1]))
            rest = [(token[stop:], d1[stop:], n[stop:])]
            rows = len(token) - stop
            token, d1, n = token[:stop], d1[:stop], n[:stop]
            new = np.ones(stop, bool)
            new[1:] = (token[1:] != token[:-1]) | (d1[1:] != d1[:-1])
            token, d1, n = token[new], d1[new], n[new]
            left = np.arange(len(token))
            for step in range(1, len(token)):
                left = left[left + step < len(token)]
                left = left[token[left] == token[left + step]]
                if not len(left):
                    break
                small, large = np.minimum(n[left], n[left + step]), np.maximum(n[left], n[left + step])
                fit = 100 * small >= percent * large
                yield pa.record_batch({"a": d1[left[fit]], "b": d1[left[fit] + step], "least": Prefixes.shared(small[fit])})

        for batch in batches:
            rest.append(tuple(batch[c].to_numpy() for c in ("token", "d1", "n")))
            rows += len(batch)
            if rows >= PAIRED_ROWS:
                yield from paired(last=False)
        if rows:
            yield from paired(last=True)

    rows = signed.select(F.explode("tokens").alias("token"), "d1", "n")
    found = rows.repartition("token").sortWithinPartitions("token", "d1").mapInArrow(pairs, "a bigint, b bigint, least bigint")
    return found.groupBy("a", "b").agg(F.count("*").alias("tokens"), F.min("least").alias("least")).where("tokens >= least").select("a", "b")


def _combined(signed: DataFrame) -> DataFrame:
    """Candidates a, b (digests): every set with a combination, and the first set that has it too."""
    keyed = signed.select(F.explode("keys").alias("key"), "d1").distinct()
    first = keyed.groupBy("key").agg(F.min("d1").alias("a"))
    return keyed.join(first, "key").where("a < d1").select("a", F.col("d1").alias("b"))


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """Parity of the number of tokens in each of 512 cells: two sets differ in at least as many
    tokens as their sketches differ in bits."""
    cells = np.bincount((tokens >> np.uint64(20)).astype(np.int64) & (64 * SKETCH_WORDS - 1), minlength=64 * SKETCH_WORDS)
    return np.packbits(cells & 1).view(np.uint64)


def _links(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough links between ``left`` and ``right`` rows to connect all that are linked.

    A row is compared with all others at once: sketches rule most out, and a table of the row's own
    tokens counts what the rest have in common with it. Rows that are connected already are skipped."""
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.cumsum(sizes) - sizes
    sketches = np.stack([_sketch(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own, group, found = np.zeros(len(tokens), np.int64), np.arange(len(sets)), []
    for i in left:
        other = right[right > i] if left is right else right
        other = other[group[other] != group[i]]
        apart = np.bitwise_count(sketches[other] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        other = other[apart * (100 + percent) <= (sizes[other] + sizes[i]) * (100 - percent)]
        if not len(other):
            continue
        mine = tokens[starts[i]:starts[i] + sizes[i]]
        own[mine] = 1
        ends = np.cumsum(sizes[other])
        places = np.arange(ends[-1]) + np.repeat(starts[other] - ends + sizes[other], sizes[other])
        common = np.add.reduceat(own[tokens[places]], ends - sizes[other])
        own[mine] = 0
        linked = other[100 * common >= percent * (sizes[other] + sizes[i] - common)]
        joined, first = np.unique(group[linked], return_index=True)
        found += [(int(ids[i]), int(ids[j])) for j in linked[first]]
        group[np.isin(group, joined)] = group[i]
    return found


def _compared(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links a, b within coarse groups (members: node, n, component); a group's documents are dealt into
    blocks of about BLOCK_TOKENS tokens, and every two blocks meet in one task."""
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).cast("int").alias("blocks"))
    members = members.join(blocks, "component").select("node", "component", "blocks")

    @F.arrow_udf("binary")
    def tokens(col: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for part in chunks(col) for s in ngram_sets(part, size)], pa.binary())

    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (texts.join(members.hint("shuffle_hash"), texts.id == members.node)
             .select("node", "component", "blocks", block.alias("block"), tokens.asNondeterministic()("text").alias("tokens"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "block", "tokens", "component", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))

    def compare(cell: pa.Table) -> pa.Table:
        ids, own = cell["node"].to_numpy(), cell["block"].to_numpy()
        i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell["tokens"]]
        left = np.flatnonzero(own == i)
        found = _links(ids, sets, left, left if i == j else np.flatnonzero(own == j), percent)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return cells.groupBy("component", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def similar_groups(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                   percent: int = 90) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_shingles`` (distinct word n-grams) and ``component_id``,
    the smallest id reachable over links, the row's own included. Two documents link when
    ``100 * common n-grams >= percent * n-grams of either``; A-Z count as a-z.

    A text with fewer than ``size`` words is one n-gram. NULL, empty and blank texts have none and
    link with nothing. Ids are expected to be unique; a repeated row gets the same result each time.
    A row without id gets the group of its text. Other columns are ignored. Intermediate tables go to ``folder``,
    which must be new and shared by all executors."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    common = _common(texts, folder, size, percent)
    signed = written(_signed(texts, size, percent, common), f"{folder}/signed")
    reps = written(signed.where("n > 0").groupBy("d1", "d2", "n").agg(F.min("id").alias("rep")).where("rep is not null"), f"{folder}/sets")
    candidates = _sharing(signed, percent).union(_combined(signed))
    groups = connected_components(candidates, "a", "b", f"{folder}/coarse")
    members = reps.join(groups, reps.d1 == groups.node).groupBy(F.col("rep").alias("node"), "component").agg(F.sum("n").alias("n"))
    links = _compared(texts, members, size, percent)
    linked = connected_components(links, "a", "b", f"{folder}/links")
    found = (reps.join(linked, reps.rep == linked.node, "left")
             .select("d1", "d2", "n", F.coalesce("component", "rep").alias("component")))
    return (signed.join(found, ["d1", "d2", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.least(F.coalesce("component", "id"), "id").alias("component_id")))
