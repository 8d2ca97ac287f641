"""Byte-level BPE: whole texts to token ids and back, as the tokenizer libraries do it.

Texts are first split into words, numbers, punctuation, white space and English contractions,
as PATTERN says.

No regular expression runs over the text. Every code point has a class, every class maps the
state of a small automaton to the next one, and such mappings compose associatively. A blocked
scan over a table of all compositions gives the state at every position of a whole chunk in a few
array passes. Each distinct slice is merged once by the ranks and then comes from a cache."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import CHUNK, chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LETTER, NUMBER, OTHER, SHORT, LONG, WHITE, JOINED, ALONE, END = range(9)
BLANK, QUOTE = WHITE, SHORT
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)
CACHED = 100_000

# Class of a white character by what follows: more white or the end (0-15), anything else (16-31).
_WHITE_BEFORE = np.tile(np.arange(16, dtype=np.uint8), 2)
_WHITE_BEFORE[[BLANK, ALONE]] = WHITE
_WHITE_BEFORE[16 + BLANK] = JOINED


@functools.cache
def _code_point_classes() -> np.ndarray:
    """Class of every code point, from the Unicode tables inside the tokenizer library: Python's
    own may be of another version."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", ALONE)):
        one = tiktoken.Encoding("class", pat_str=pattern, special_tokens={},
                                mergeable_ranks={bytes([i]): i for i in range(256)})
        out[np.frombuffer(one.decode_bytes(one.encode_ordinary(points)).decode().encode("utf-32-le"), np.uint32)] = kind
    out[ord(" ")], out[ord("'")] = BLANK, QUOTE
    return out


class _Automaton:
    """``after[f]``: state that mapping f leads to from FRESH; ``join[16 * f + g]``: f, then g (there
    are 15 mappings in all); ``of[c]``: mapping of class c; ``cut[16 * state + c]``: whether a slice
    begins at such a character."""

    def __init__(self):
        step = np.zeros((8, 9), np.uint8)
        cut = np.ones((8, 9), bool)
        step[:, [LETTER, NUMBER, OTHER, SHORT, LONG, WHITE, JOINED, ALONE, END]] = [
            IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_LEFT, TWO_LEFT, IN_WHITE, AFTER_BLANK, FRESH, FRESH]
        for state, kinds in ((IN_LETTERS, [LETTER]), (IN_NUMBERS, [NUMBER]), (IN_WHITE, [WHITE]),
                             (IN_OTHER, [OTHER, SHORT, LONG]), (AFTER_BLANK, [LETTER, NUMBER, OTHER, SHORT, LONG])):
            cut[state, kinds] = False
        for state in (IN_OTHER, AFTER_BLANK):  # an apostrophe inside punctuation begins no contraction
            step[state, [SHORT, LONG]] = IN_OTHER
        step[TWO_LEFT, LETTER], step[ONE_LEFT, LETTER] = ONE_LEFT, FRESH
        cut[[ONE_LEFT, TWO_LEFT], LETTER] = False
        self.cut = np.pad(cut, ((0, 0), (0, 7))).reshape(-1)
        known = {tuple(range(8)): 0}
        for f in (rows := list(known)):  # grows while it is read: all mappings that can be composed
            for c in range(9):
                g = tuple(int(step[s, c]) for s in f)
                if g not in known:
                    known[g] = len(known)
                    rows.append(g)
        self.of = np.array([known[tuple(map(int, step[:, c]))] for c in range(9)], np.uint8)
        self.after = np.array([f[FRESH] for f in rows], np.uint8)
        self.join = np.zeros((16, 16), np.uint8)
        self.join[:len(rows), :len(rows)] = [[known[tuple(g[s] for s in f)] for g in rows] for f in rows]
        self.join = self.join.reshape(-1)

    def scan(self, steps: np.ndarray) -> np.ndarray:
        """Composition of all mappings up to and with each position."""
        n, width = len(steps), 128
        if n <= width:
            out = steps.copy()
            for i in range(1, n):
                out[i] = self.join[out[i - 1] << 4 | out[i]]
            return out
        rows = -(-n // width)
        grid = np.zeros(rows * width, np.uint8)
        grid[:n] = steps
        grid = np.ascontiguousarray(grid.reshape(rows, width).T)
        for i in range(1, width):
            grid[i] = self.join.take(grid[i - 1] << 4 | grid[i])
        before = np.zeros(rows, np.uint8)
        before[1:] = self.scan(grid[-1])[:-1]
        return self.join.take(before << 4 | grid).T.reshape(-1)[:n]


@functools.cache
def _automaton() -> _Automaton:
    return _Automaton()


def split(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """``joined, starts, ends, bounds``: text i has the slices ``joined[starts[k]:ends[k]]`` for k
    in ``bounds[i]:bounds[i + 1]``."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    stops = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = _code_point_classes()[points]
    kinds[stops] = END
    solid = np.zeros(len(kinds), bool)
    solid[:-1] = kinds[1:] < BLANK
    quotes = np.flatnonzero(kinds == QUOTE)
    kinds = _WHITE_BEFORE.take(kinds | solid.view(np.uint8) << 4)
    one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    kinds[quotes] = np.where(short, SHORT, np.where(long, LONG, OTHER))
    auto = _automaton()
    states = np.full(len(kinds), FRESH, np.uint8)
    states[1:] = auto.after.take(auto.scan(auto.of.take(kinds))[:-1])
    cuts = np.flatnonzero(auto.cut.take(states << 4 | kinds))
    own = kinds[cuts] != END
    starts, ends = cuts[own], np.append(cuts[1:], len(kinds))[own]
    return joined, starts, ends, np.searchsorted(starts, np.concatenate([[0], stops + 1]))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


@functools.cache
def library_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer library's own encoding with the same split pattern, for jobs that need ids
    only; one per rank file and Python worker."""
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


class Vocabulary:
    """The bytes of all tokens in one array: token i has ``lengths[i]`` of them from ``places[i]`` on."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int32)
        self.places = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of each run ``ids[ends[i]:ends[i + 1]]``, every token put at its offset."""
        sizes = self.lengths[ids]
        sums = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(sizes, out=sums[1:])
        shift = np.repeat(sums[ends[:-1]] - np.append(offsets, 0)[ends[:-1]], np.diff(ends))
        data, inside = np.zeros(sums[-1], np.uint8), np.arange(sums[-1]) - np.repeat(sums[:-1], sizes)
        data[np.repeat(offsets + shift, sizes) + inside] = self.bytes[np.repeat(self.places[ids], sizes) + inside]
        return [data[a:b].tobytes() for a, b in zip(sums[ends[:-1]], sums[ends[1:]])]


class Encoder:
    """Ranks of one file, and the ids of slices met before as little-endian bytes."""

    def __init__(self, path: str):
        self.path, ranks = path, read_ranks(path)
        self.tokens = Vocabulary(ranks)
        self.lengths = self.tokens.lengths
        self.cache: dict[str, bytes] = {}
        # The library merges pairs. Slices reach it as they are, either side of a NUL or (rarely) alone.
        self.apart = tiktoken.Encoding("slices", pat_str=r"[^\x00]+", mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def whole(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("slice", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(self.path), special_tokens={})

    def _merge(self, pieces: list[str]) -> None:
        """Add the ids of new slices to the cache; the library merges all of them in one call."""
        if len(self.cache) + len(pieces) > CACHED:
            self.cache.clear()
        plain = [p for p in pieces if "\0" not in p]
        ids = np.array(self.apart.encode_ordinary("\0".join(plain)), np.uint32)
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(p.encode()) for p in plain]), side="left") + 1
        data, at = ids.tobytes(), 0
        for piece, end in zip(plain, (4 * ends).tolist()):
            self.cache[piece] = data[at:end]
            at = end
        for piece in pieces:
            if "\0" in piece:
                self.cache[piece] = np.array(self.whole.encode_ordinary(piece), np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        joined, starts, ends, bounds = split(texts)
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        ids = list(map(self.cache.get, pieces))
        if new := [i for i, x in enumerate(ids) if x is None]:
            self._merge(list({pieces[i] for i in new}))
            for i in new:
                ids[i] = self.cache[pieces[i]]
        return [b"".join(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per rank file and Python worker."""
    return Encoder(path)


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(read_ranks(path))


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", verify: bool = False) -> DataFrame:
    """``id_col``, ``ids`` and ``offsets`` (the byte at which each token starts) of every whole text,
    without special tokens: their strings are ordinary text. With ``verify`` also ``decoded``, the bytes
    made from the ids again. NULL and empty texts have no ids, repeated rows each get theirs, other
    columns are ignored.

    ``ranks`` is a rank file (base64 token and rank per line) that every worker can open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(ranks)
        for batch in batches:
            at = 0
            for part in chunks(batch.column(1)):  # one small batch each: tokens take more room than text
                texts = codec.encode(part)
                ends = np.cumsum([0, *(len(x) // 4 for x in texts)])
                ids = np.frombuffer(b"".join(texts), "<i4")
                sums = np.cumsum(codec.lengths[ids], dtype=np.int64) - codec.lengths[ids]
                offsets = (sums - np.repeat(np.append(sums, 0)[ends[:-1]], np.diff(ends))).astype(np.int32)
                columns = [batch.column(0).slice(at, len(part)),
                           *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (ids, offsets))]
                if verify:
                    columns.append(pa.array(codec.tokens.decode(ids, offsets, ends), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [id_col, "ids", "offsets", "decoded"][:len(columns)])
                at += len(part)

    kind = docs.schema[id_col].dataType.simpleString()
    more = ", decoded binary" if verify else ""
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, offsets array<int>{more}")


def decode(ids: Column, offsets: Column, ranks: str) -> Column:
    """The bytes that ``ids`` stand for, each token put at its offset. Offsets may start above 0, so
    any run of a text's tokens gives that part of the text. NULL ids give no bytes."""

    @F.arrow_udf("binary")
    def run(col: pa.Array, places: pa.Array) -> pa.Array:
        flat, at = col.flatten().to_numpy(), places.flatten().to_numpy()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(col), 0).to_pylist()])
        out, lo = [], 0
        while lo < len(ends) - 1:
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + CHUNK // 4, side="right")) - 1)
            own = slice(ends[lo], ends[hi])
            out += vocabulary(ranks).decode(flat[own], at[own], ends[lo:hi + 1] - ends[lo])
            lo = hi
        return pa.array(out, pa.binary())

    return run.asNondeterministic()(ids, offsets)
