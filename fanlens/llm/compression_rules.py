"""Quality rules on whole texts: word statistics, and bands for how far a text compresses.

Text that zstandard shrinks far more than prose repeats itself; text that it hardly shrinks is
encoded or random. How far prose shrinks depends on its length, so every length has limits of its
own. They hold for the whole text and for fixed chunks of it: a long text may look right as a whole
though a good part of it is one line again and again."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from fanlens.llm.text import Words, chunks, mix

SYMBOLS = "#*$%&|<>"
SPACE_CHARS = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Bands:
    """``limits``: from so many bytes on, the smallest and the largest share of its size that a text
    may compress to. From 1000 bytes on the largest lies below 0.75, the least that random base64
    can reach (6 of 8 bits). ``chunk``: bytes per chunk. A text fails if it breaks its own limits, or if more
    than ``bad_chunks`` of its chunks break theirs. Texts below the first length never fail."""

    limits: tuple[tuple[int, float, float], ...] = (
        (100, 0.40, 1.10), (300, 0.35, 0.90), (1000, 0.30, 0.72), (4000, 0.25, 0.70), (30_000, 0.20, 0.65))
    chunk: int = 4096
    bad_chunks: float = 0.25
    level: int = 3


class _Judge:
    def __init__(self, bands: Bands):
        self.bands, self.compress = bands, zstandard.ZstdCompressor(level=bands.level).compress

    def ratio(self, data: bytes) -> float:
        return len(self.compress(data)) / max(1, len(data))

    def within(self, size: int, ratio: float) -> bool:
        fits = [low <= ratio <= high for least, low, high in self.bands.limits if size >= least]
        return not fits or fits[-1]

    def __call__(self, text: str) -> tuple[float, float]:
        """Compressed share of the whole, and share of its chunks outside their limits."""
        data, step = text.encode(), self.bands.chunk
        whole = self.ratio(data)
        if len(data) <= step:
            return whole, 0.0
        parts = [data[i:i + step] for i in range(0, len(data), step)]
        return whole, sum(not self.within(len(p), self.ratio(p)) for p in parts) / len(parts)


def repeated_words(words: Words, window: int = 8) -> np.ndarray:
    """Per text: words inside runs of ``window`` words that the text holds twice or more."""
    grams = words.windows(window)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = np.flatnonzero(owner[:len(grams)] == owner[window - 1:]) if len(grams) else np.zeros(0, np.int64)
    keys = grams[inside] ^ mix(owner[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    steps = np.zeros(len(words.hashes) + 1, np.int64)
    steps[inside[twice]] += 1
    np.subtract.at(steps, inside[twice] + window, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])
    return covered[words.bounds[1:]] - covered[words.bounds[:-1]]


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(SPACE_CHARS)]
    return len(lines) - len(set(lines))


RESULT = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
          "ratio: double, bad_chunks: double, base_failed: boolean, kept: boolean>")


def quality_rules(text: Column, bands: Bands | None = None, least_words: int = 20, most_repeated: int = 30) -> Column:
    """Statistics of a whole text and the verdict on it.

    Words are runs without ASCII white space. ``word_chars``: code points in words; ``n_symbols``:
    characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: see :func:`repeated_words`. ``base_failed``: fewer than ``least_words`` words,
    or more than ``most_repeated`` percent of them repeated. ``kept``: neither that nor outside the
    compression ``bands``. NULL counts as an empty text, which is not kept."""
    bands = bands or Bands()

    @F.arrow_udf(RESULT)
    def run(col: pa.Array) -> pa.Array:
        judge, columns = _Judge(bands), [[np.zeros(0)] for _ in range(9)]
        for part in chunks(col):
            words = Words(part)
            n, repeated = np.diff(words.bounds), repeated_words(words)
            chars = np.array([len(t) - sum(map(t.count, SPACE_CHARS)) for t in part])
            symbols = np.array([sum(map(t.count, SYMBOLS)) for t in part])
            ratio, bad = np.array([judge(t) for t in part]).T
            failed = (n < least_words) | (100 * repeated > most_repeated * n)
            fits = np.array([judge.within(len(t.encode()), r) for t, r in zip(part, ratio)]) & (bad <= bands.bad_chunks)
            for column, values in zip(columns, (n, chars, symbols, np.array([*map(_repeated_lines, part)]), repeated, ratio,
                                                bad, failed, ~failed & fits)):
                column.append(values)
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(k.to_pandas_dtype()), k) for c, k in zip(columns, kinds)],
                                          ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio",
                                           "bad_chunks", "base_failed", "kept"])

    return run.asNondeterministic()(text)
