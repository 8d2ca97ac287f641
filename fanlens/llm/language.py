"""Language identification with bit-sliced Bloom filters.

One filter holds all languages: each cell is a bit mask, one bit per language. An n-gram of four
bytes is looked up in a few cells, and the AND of their masks names every language that has it. A
language's hits are corrected for the false positives that its own fill lets expect; the highest
corrected share of n-grams decides."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import chunks

SAMPLE = 3000
CELLS = 1 << 18
PROBES = (0x9E3779B1, 0x85EBCA6B)
LEAST_SHARE = 0.01
UNKNOWN = "und"


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every four successive bytes of each lower-cased text, a blank put before and after it, and the
    bounds of each text's n-grams."""
    data = [b" " + t.lower().encode() + b"  " for t in texts]
    flat = np.frombuffer(b"".join(data) + b"   ", np.uint8).astype(np.uint32)
    grams = flat[:-3] | flat[1:-2] << 8 | flat[2:-1] << 16 | flat[3:] << 24
    keep = np.ones(len(grams), bool)
    ends = np.cumsum([len(d) for d in data])
    for k in range(3):
        keep[ends - 1 - k] = False
    return grams[keep], np.concatenate([[0], ends - 3 * np.arange(1, len(texts) + 1)])


def _cells(grams: np.ndarray, probe: int) -> np.ndarray:
    return (grams * np.uint32(probe)) >> np.uint32(32 - CELLS.bit_length() + 1)


@dataclass(frozen=True)
class Filter:
    """``masks``: a row of cells per 64 languages; ``false``: each language's false positive rate."""

    languages: list[str]
    masks: np.ndarray
    false: np.ndarray

    def shares(self, texts: list[str]) -> np.ndarray:
        """Corrected share of each text's n-grams in each language, 0 at least."""
        grams, bounds = ngrams(texts)
        found = [_cells(grams, p) for p in PROBES]
        n, out = np.diff(bounds), np.zeros((len(texts), len(self.languages)))
        for k, row in enumerate(self.masks):
            masks = row.take(found[0])
            for cells in found[1:]:
                masks &= row.take(cells)
            for bit in range(min(64, len(self.languages) - 64 * k)):
                hits = np.concatenate([[0], np.cumsum(masks >> np.uint64(bit) & np.uint64(1))])
                out[:, 64 * k + bit] = hits[bounds[1:]] - hits[bounds[:-1]]
        return np.maximum(0, (out / n[:, None] - self.false) / np.maximum(1e-9, 1 - self.false))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        shares = self.shares(texts)
        best = shares.argmax(axis=1)
        total = shares.sum(axis=1)
        score = np.where(total > 0, shares.max(axis=1) / np.where(total > 0, total, 1), 0)
        known = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample: int = SAMPLE) -> Filter:
    """Learn each language's frequent n-grams from about ``sample`` of its rows: all, or those whose
    hashed ids fall below a bound that the language's number of rows sets. Rows without text or language are left out. The languages are ordered by their
    number of rows, and the first one wins a tie."""
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)  # from 0 to 1, evenly
    rows = docs.select(place.alias("place"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "text is not null and lang is not null")
    sizes = rows.groupBy("lang").count()
    # One row per language, as in the filter itself; texts that aren't sampled never leave their task.
    first = rows.join(F.broadcast(sizes), "lang").where(F.col("place") * F.col("count") < sample)

    def frequent(group: pa.Table) -> pa.Table:
        """N-grams that at least LEAST_SHARE of the sampled texts have."""
        seen, texts = np.zeros(0, np.uint32), group["text"].combine_chunks()
        found = []
        for part in chunks(texts):
            grams, bounds = ngrams(part)
            owner = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(bounds))
            found.append((np.unique(owner << np.uint64(32) | grams) & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        seen, counts = np.unique(np.concatenate(found), return_counts=True)
        seen = seen[counts >= max(1, LEAST_SHARE * len(texts))]
        return pa.table({"lang": [group["lang"][0].as_py()], "grams": pa.array([seen.tobytes()], pa.binary())})

    grams = first.select("lang", "text").groupBy("lang").applyInArrow(frequent, "lang string, grams binary")
    learned = grams.join(sizes, "lang").orderBy(F.desc("count"), "lang").collect()
    masks = np.zeros((max(1, -(-len(learned) // 64)), CELLS), np.uint64)
    false = np.zeros(len(learned))
    for i, row in enumerate(learned):
        own, bit = np.frombuffer(bytes(row.grams), np.uint32), np.uint64(1 << i % 64)
        for probe in PROBES:
            masks[i // 64][_cells(own, probe)] |= bit
        false[i] = ((masks[i // 64] & bit) > 0).mean() ** len(PROBES)
    return Filter([r.lang for r in learned], masks, false)


def identify(text: Column, model: Filter) -> Column:
    """``lang_pred`` and ``score`` (the language's part of all corrected shares, 0 to 1) of a whole text.

    NULL texts, and texts without a letter, are ``und`` with score 0, as are all if no language was
    learned. A text with letters always gets a learned language."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def run(col: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for part in chunks(col):
            found = model.predict(part) if model.languages else ([UNKNOWN] * len(part), np.zeros(len(part)))
            names += found[0]
            scores.append(found[1])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return run.asNondeterministic()(text)
