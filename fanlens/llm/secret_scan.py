"""Secrets in texts: keywords first, patterns only where a keyword is, checksums where a key has one.

An Aho-Corasick automaton finds all keywords in one pass. Only there is a pattern tried, anchored at
the keyword. Access tokens that end in a checksum of themselves count only if it is right, so that
words which merely look like tokens are left alone."""

from __future__ import annotations

import functools
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fanlens.llm.text import chunks

#: In this order spans with the same start are listed. ``checked``: tokens with a right checksum.
KINDS = ("assign", "access", "hex", "checked")
ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
            "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOWER = {i: i + 32 for i in range(65, 91)}
HIDDEN = "[SECRET]"


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """Six base-62 digits of the CRC-32 of a token's body."""
    left, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        left, digit = divmod(left, 62)
        out = DIGITS[digit] + out
    return out


def _match(kind: str, text: str, start: int) -> tuple[int, bool]:
    """End of the pattern's match at ``start`` (0: none) and whether it counts as a secret."""
    if kind == "assign":
        m = ASSIGN.match(text, start)
        return (m.end(), len(m[1]) >= 6) if m else (0, False)
    if kind == "access":
        m = ACCESS.match(text, start)
        return (m.end(), len(m[0]) >= 20) if m else (0, False)
    m = CHECKED.match(text, start)
    return (m.end(), checksum(m[1]) == m[2]) if m else (0, False)


def find(text: str) -> list[tuple[int, int, int]]:
    """``start, number of the kind, end`` of every secret, in this order; spans of a kind don't overlap."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals become two characters
        lower = text.translate(LOWER)
    out, done = [], dict.fromkeys(KINDS, 0)
    for last, (kind, size) in _keywords().iter(lower):
        start = last + 1 - size
        if start >= done[kind]:
            end, secret = _match(kind, text, start)
            done[kind] = max(end, done[kind])
            if secret:
                out.append((start, KINDS.index(kind), end))
    out += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return sorted(out)


def scan(text: Column) -> Column:
    """``array<struct<kind, start, end>>``: secrets of a whole text in code points, the end exclusive,
    by start and then kind. NULL and empty texts have none."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def run(col: pa.Array) -> pa.Array:
        ends, found = [0], []
        for part in chunks(col):
            for t in part:
                found += find(t)
                ends.append(len(found))
        spans = pa.StructArray.from_arrays([pa.array([KINDS[k] for _, k, _ in found], pa.string()), pa.array([s for s, _, _ in found], pa.int32()),
                                            pa.array([e for _, _, e in found], pa.int32())], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)

    return run.asNondeterministic()(text)


def hidden(text: str) -> str:
    out, at = [], 0
    for start, _, end in find(text):
        if start >= at:
            out += [text[at:start], HIDDEN]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact(text: Column) -> Column:
    """The text with every secret, or run of overlapping ones, replaced by ``[SECRET]``; NULL stays."""

    @F.arrow_udf("string")
    def run(col: pa.Array) -> pa.Array:
        return pa.array([hidden(t) for part in chunks(col) for t in part], pa.string())

    return F.when(text.isNotNull(), run.asNondeterministic()(text))
