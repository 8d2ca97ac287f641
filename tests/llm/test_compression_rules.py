import base64
import random
import re

from pyspark.sql import functions as F

from fanlens.llm.compression_rules import quality_rules
from tests.llm.helpers import docs_of


def statistics(text):
    """The same counts, written plainly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def judged(spark, texts):
    rows = docs_of(spark, texts).select("doc_id", quality_rules(F.col("text")).alias("q")).collect()
    return [r.q for r in sorted(rows)]


def test_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a b\na b\n\n a b", "x " * 8, "x " * 9, "x y z é*", "<a>|b|#\x1f&", "a b c d e f g h " * 2]
    texts += ["".join(rng.choices(["a", "b ", " ", "\n", "a b c d e f g h i ", "é%", "\t"], k=rng.randint(0, 90))) for _ in range(200)]
    for text, q in zip(texts, judged(spark, texts)):
        assert tuple(q)[:5] == statistics(text or ""), repr(text)
        assert q.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)


def test_verdicts(spark):
    rng = random.Random(4)
    syllables = ["ka", "lo", "mi", "tu", "ren", "sha", "po", "dra", "vel", "in", "os", "e"]

    def prose(n):
        """Made-up prose: words of random syllables, common ones more often."""
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
        return " ".join(rng.choice(words[:30]) if rng.random() < 0.3 else w for w in words)

    noise = base64.b85encode(rng.randbytes(30_000)).decode().replace("<", " ").replace("0", " ")
    listing = "".join(f"{i} one row of a listing that hardly changes\n" for i in range(400))
    cases = [(prose(n), True) for n in (25, 60, 200, 1000, 20_000)]
    cases += [("too short", False), (None, False), (noise, False), (listing, False), (prose(4000) + listing, False)]
    assert [q.kept for q in judged(spark, [t for t, _ in cases])] == [k for _, k in cases]


def test_wrapped_base64_is_not_kept(spark):
    """Random bytes as in made-up certificates and attachments of 1.5 to 3.9 KB, in 20 lines or more."""
    rng = random.Random(5)
    texts = [base64.encodebytes(rng.randbytes(n)).decode() for n in (1140, 1900, 2900)]
    assert [len(t) // 100 for t in texts] == [15, 25, 39]
    assert [(q.base_failed, q.kept) for q in judged(spark, texts)] == [(False, False)] * 3


def test_empty_table(spark):
    assert docs_of(spark, []).select(quality_rules(F.col("text"))).collect() == []
