"""URL rules looked up in a sorted array of digests.

A rule is a host and a path prefix with a verdict. Rules are stored as one file: sorted 64-bit
xxhash keys, then the full strings. Spark hands the file to every executor once, where all tasks map
the same memory. URLs are probed by binary search, a whole batch at a time, and a hit counts only if
the stored string is the same, so that equal digests of different rules do no harm."""

from __future__ import annotations

import functools
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.session import run_dir, written

#: Largest list that is sent to the executors.
MOST_BYTES = 64 << 20
SIGN = np.uint64(1 << 63)
#: Words in the names of sites that training data leaves out: adult content, gambling, medicine sold without
#: prescription, advertising and tracking, spam, pirated copies.
UNWANTED = (
    "adult", "escort", "escorts", "nude", "porn", "porno", "sex", "xxx",
    "bet", "bets", "betting", "bingo", "casino", "casinos", "gambling", "jackpot", "poker", "roulette", "slots",
    "cialis", "pharma", "pharmacy", "pills", "steroids", "viagra",
    "ads", "adserver", "adservice", "banners", "clicks", "popunder", "popups", "tracker", "tracking",
    "linkfarm", "phishing", "spam",
    "cracked", "keygen", "torrent", "torrents", "warez",
)
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rules:
    """A stored list. ``shapes``: all (labels of the host, length of the path) that rules have."""

    name: str
    shapes: tuple[tuple[int, int], ...]


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


def publish(spark: SparkSession, rules: dict[str, str] | DataFrame, digest=_digest, most_bytes: int = MOST_BYTES) -> Rules:
    """Store ``rules``, ``host/path prefix`` -> ``allow`` or ``block``, for all executors. A table of rules has the
    columns ``rule`` and ``verdict``; of a rule with both verdicts, ``block`` counts.

    Spark sorts the list. It is sent to every executor, so one of more than ``most_bytes`` raises ValueError."""
    if isinstance(rules, dict):
        rules = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    rules = written(rules.groupBy("rule").agg(F.max("verdict").alias("verdict"), F.min("verdict").alias("other")), "url_rules")
    valid = F.contains("rule", F.lit("/")) & F.col("verdict").isin("allow", "block") & F.col("other").isin("allow", "block")
    if bad := rules.where(~F.coalesce(valid, F.lit(False))).first():
        raise ValueError(f"not a rule: {bad.rule}, {bad.verdict}")
    size = rules.agg(F.sum(F.octet_length("rule") + 17)).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the list takes {size} bytes, more than {most_bytes}")

    @F.arrow_udf("bigint")
    def key(col: pa.Array) -> pa.Array:  # the highest bit is flipped: signed order is then that of the digests
        return pa.array((np.array([digest(r) for r in col.to_pylist()], np.uint64) ^ SIGN).view(np.int64))

    listed = rules.select(key.asNondeterministic()("rule").alias("key"), "rule", "verdict").orderBy("key", "rule").toArrow()
    keys = listed["key"].to_numpy().view(np.uint64) ^ SIGN
    order = listed["rule"].to_pylist()
    texts = [(v[0] + r).encode() for r, v in zip(order, listed["verdict"].to_pylist())]
    ends = np.cumsum([len(texts), *map(len, texts)], dtype=np.uint64)
    data = np.array([len(texts)], np.uint64).tobytes() + keys.tobytes() + ends.tobytes() + b"".join(texts)
    name = f"url-rules-{uuid.uuid4().hex}"
    path = f"{run_dir(spark, 'url_rules')}/{name}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    for at in range(0, len(data), 1 << 20):
        out.write(bytearray(data[at:at + (1 << 20)]))
    out.close()
    spark.sparkContext.addFile(path)
    shapes = {(r.partition("/")[0].count(".") + 1, len(r) - r.index("/")) for r in order}
    return Rules(name, tuple(sorted(shapes)))


def unwanted_hosts(urls: DataFrame, words: tuple[str, ...] = UNWANTED, url_col: str = "url") -> DataFrame:
    """A list for :func:`publish` that blocks every host of ``urls`` with one of ``words`` in its name. Only whole
    words count, parted by dots and hyphens: ``bet`` is in ``my-bet.example``, not in ``better.example``. NULL and
    relative URLs have no host."""
    rest = F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hosts = urls.select(host.alias("host")).where("host <> ''").distinct()
    named = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)).cast("array<string>"))
    return hosts.where(named).select(F.concat("host", F.lit("/")).alias("rule"), F.lit("block").alias("verdict"))


class _Stored:
    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.uint64)[0])
        self.keys, self.ends = data[8:8 + 8 * n].view(np.uint64), data[8 + 8 * n:16 + 16 * n].view(np.uint64)
        self.texts = data[16 + 16 * n:]

    def find(self, wanted: list[str], digest) -> list[str | None]:
        """The verdict of each string that is a rule."""
        keys = np.array([digest(w) for w in wanted], np.uint64)
        places, out, n = np.searchsorted(self.keys, keys), [None] * len(wanted), len(self.keys)
        for i in np.flatnonzero(self.keys[np.minimum(places, n - 1)] == keys) if n else []:
            at = int(places[i])
            while at < n and self.keys[at] == keys[i]:
                stored = self.texts[int(self.ends[at]) - n:int(self.ends[at + 1]) - n].tobytes().decode()
                if stored[1:] == wanted[i]:
                    out[i] = "allow" if stored[0] == "a" else "block"
                    break
                at += 1
        return out


@functools.cache
def _stored(name: str) -> _Stored:
    return _Stored(SparkFiles.get(name))


def parts(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    cut = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:cut].partition("/")
    return host.translate(UPPER), slash + path


def judge(url: Column, rules: Rules, default: str = "allow", digest=_digest) -> Column:
    """``host``, ``path``, the ``rule`` that decides (NULL: none) and the ``verdict``.

    A rule fits its host and all subdomains if the path starts with its own. The longest one decides,
    of equally long ones that with the longer host. URLs that no rule fits get ``default``; a NULL or
    relative URL has an empty host and path, which no rule fits."""

    @F.arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def run(col: pa.Array) -> pa.Array:
        stored, split = _stored(rules.name), [parts(u) for u in col.to_pylist()]
        found, verdicts = [None] * len(split), [default] * len(split)
        labels = [host.split(".") for host, _ in split]
        for size, length in sorted(rules.shapes, key=lambda s: s[0]):
            rows = [i for i, (_, path) in enumerate(split) if len(labels[i]) >= size and len(path) >= length]
            wanted = [".".join(labels[i][-size:]) + split[i][1][:length] for i in rows]
            for i, rule, verdict in zip(rows, wanted, stored.find(wanted, digest)):
                if verdict and (found[i] is None or (len(rule), rule.index("/")) > (len(found[i]), found[i].index("/"))):
                    found[i], verdicts[i] = rule, verdict
        columns = [[h for h, _ in split], [p for _, p in split], found, verdicts]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "path", "rule", "verdict"])

    return run.asNondeterministic()(url)
