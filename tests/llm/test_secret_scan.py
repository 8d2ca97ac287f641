import random
import re

from pyspark.sql import functions as F

from fanlens.llm.secret_scan import checksum, find, hidden, redact, scan
from tests.llm.helpers import docs_of

# All credentials here are made up for the tests.
BODY = "Ab3" * 10


def plain(text):
    """The patterns run over the whole text, without keywords."""
    out = []
    for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII):
        out += [(m.start(), 0, m.end())] * (len(m[2]) >= 6)
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(out + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_equals_patterns_over_whole_texts():
    rng = random.Random(1)
    parts = ["password", "PassWD", "secret", "toKen", "token=token=secret", "api_key", "APIKEY", "\"", "'", " ", "  ", ":", "=", "abc", "x1/+_.-",
             "AKIA", "AKIAAKIA" + "Q7" * 8, "akia", "0123456789abcdef", "fe", "İ", "ſecret", "toKen", "é", "\n", "漢"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert find(text) == plain(text), text


def test_checksums():
    good = "ghp_" + BODY + checksum(BODY)
    assert find(f"é {good}.") == [(2, 3, 42)]
    assert find("ghp_" + BODY + "000000") == find(good + "a") == find("npm_" + BODY) == []


def test_columns(spark):
    texts = [None, "", "no secret here", "x password: hunter22 y", "é" * 50_000 + " token='" + "a" * 30 + "'", "AKIA" + "Z" * 16 + " " + "0" * 24]
    df = docs_of(spark, texts).select("doc_id", scan(F.col("text")).alias("s"), redact(F.col("text")).alias("t"))
    rows = {r[0]: r for r in df.collect()}
    assert [len(rows[i].s) for i in range(6)] == [0, 0, 0, 1, 2, 2]
    assert [(s.kind, s.start, s.end) for s in rows[4].s] == [("assign", 50001, 50038), ("hex", 50008, 50038)]
    assert [rows[i].t for i in range(4)] == [None, "", "no secret here", "x [SECRET] y"]
    assert rows[4].t.endswith("é [SECRET]'") and hidden(rows[5].t) == rows[5].t == "[SECRET] [SECRET]"
    assert docs_of(spark, []).select(scan(F.col("text"))).collect() == []
