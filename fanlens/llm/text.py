"""Vectorised access to text columns inside Arrow functions.

A batch of texts is cut into chunks of about a megabyte; every chunk is one NumPy array of bytes,
so that finding and hashing words costs a few array passes, whatever the number of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 20
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D


def chunks(texts: pa.Array, limit: int = CHUNK) -> Iterator[list[str]]:
    """The texts in order, NULL as '', in lists of at most ``limit`` bytes or one text."""
    if len(texts) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield [x or "" for x in texts.slice(at, stop - at).to_pylist()]
        at = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Tables:
    """Powers of the hash base and of its inverse, grown to the longest chunk met so far."""

    codes = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    folded = codes.copy()
    folded[65:91] = codes[97:123]
    space = np.isin(np.arange(256), list(SPACES))
    up = down = np.ones(1, np.uint64)

    @classmethod
    def grow(cls, n: int) -> None:
        if len(cls.up) < n:
            n = max(n, 2 * CHUNK)
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of several texts, in order.

    ``hashes``: one 64-bit value per word (with ``fold``, A-Z count as a-z); ``bounds``: text i has
    the words ``bounds[i]:bounds[i + 1]``; ``starts``/``ends``: byte positions in ``data``."""

    def __init__(self, texts: list[str], fold: bool = False):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
        offsets = np.zeros(len(encoded) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in encoded], out=offsets[1:])
        self.offsets = offsets
        space = np.ones(len(data) + 1, bool)
        space[1:] = _Tables.space[data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        _Tables.grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        codes = _Tables.folded if fold else _Tables.codes
        np.cumsum(codes[data] * _Tables.up[:len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * _Tables.down[self.starts])

    def windows(self, size: int) -> np.ndarray:
        """One value per run of ``size`` successive words; runs that cross texts are included, at
        the last ``size - 1`` words of each text."""
        n = len(self.hashes) - size + 1
        out = np.zeros(max(n, 0), np.uint64)
        for k in range(size if n > 0 else 0):
            out = (out * np.uint64(_BASE)) + self.hashes[k:k + n]
        return mix(out)
