import random

import numpy as np
import pytest

from fanlens.llm import jaccard_join
from fanlens.llm.jaccard_join import Bands, similar_groups
from tests.llm.helpers import docs_of, folder


def shingles(text, size=3):
    fold = {i: i + 32 for i in range(65, 91)}
    words = (text or "").translate(fold).encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(texts, percent=90, size=3):
    sets, root = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def result(spark, df, **options):
    return {r[0]: (r[1], r[2]) for r in similar_groups(df, folder(spark), **options).collect()}


def corpus(seed, n_bases, copies, edits, length):
    """Invented texts: copies of random texts with up to ``edits`` words replaced, and a passage
    that every second text ends with."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 5)))
    passage, out = " ".join(word() for _ in range(12)), []
    for _ in range(n_bases):
        base = [word() for _ in range(rng.randint(1, length))]
        for k in range(rng.randint(1, copies)):
            text = list(base)
            for _ in range(rng.randint(0, edits)):
                text[rng.randrange(len(text))] = word()
            out.append(" ".join(text) + (" " + passage if k % 2 else ""))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("seed, options", [(1, {}), (2, {"percent": 80, "size": 5}), (3, {"percent": 90})])
def test_equals_all_pairs_comparison(spark, seed, options):
    texts = corpus(seed, 25, 12, 4, 200)
    assert result(spark, docs_of(spark, texts), **options) == brute(texts, **options)


def test_blocks_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 2000)
    texts = corpus(5, 1, 1, 0, 160) * 3 + corpus(6, 2, 60, 5, 160)
    assert result(spark, docs_of(spark, texts)) == brute(texts)


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "One", "one", "two words", "Two  words", "two", "a b c", "A\tb\nc", None,
             "x " * 50, "X x x", "é b c d", "long " + "w" * 200_000]
    assert result(spark, docs_of(spark, texts)) == brute(texts)


def test_smallest_sets_that_can_link(spark):
    texts = ["a b c d e f g h i j k", "a b c d e f g h i j k l", "b c d e f g h i j k", "z b c d e f g h i j k"]
    assert result(spark, docs_of(spark, texts)) == brute(texts) == {0: (9, 0), 1: (10, 0), 2: (8, 2), 3: (9, 3)}


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    assert result(spark, docs_of(spark, [])) == {}
    df = docs_of(spark, ["a b c d", "a b c d"]).selectExpr("*", "1 as n", "2 as id", "3 as component", "4 as component_id")
    out = similar_groups(df.union(df), folder(spark))
    assert sorted(map(tuple, out.collect())) == [(0, 2, 0), (0, 2, 0), (1, 2, 0), (1, 2, 0)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_documents_that_share_a_passage_are_no_candidates(spark, size, percent):
    """Made-up texts of 300 random words that all end with the same 40 words; the last two are copies."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(300)) + " " + passage for _ in range(1500)]
    texts.append(texts[-1].replace(passage[:5], "other"))
    rows = docs_of(spark, texts).selectExpr("doc_id as id", "text")
    common = jaccard_join._common(rows, folder(spark), size, percent)
    assert 0 < len(common) <= 41 - size
    signed = jaccard_join._signed(rows, size, percent, common)
    assert jaccard_join._sharing(signed, percent).count() == 1
    assert jaccard_join._combined(signed).count() == 0


def test_common_tokens_in_large_groups_of_copies(spark):
    texts = corpus(8, 3, 1, 0, 150) + corpus(9, 1, 1, 0, 150) + [t for s in range(10, 90) for t in corpus(5, 2, 1, 0, 200)[:1]]
    rng = random.Random(3)
    near = []
    for t in texts[4:]:
        words = t.split()
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(40))
        near.append(" ".join(words))
    assert result(spark, docs_of(spark, texts + near)) == brute(texts + near)


def test_every_linking_pair_of_sizes_shares_a_band():
    bands = Bands(90)
    for a in range(9, 600):
        for b in range(a, a * 10 // 9 + 1):
            shared = {k: c for k, c in bands.of(a)}.items() & {k: c for k, c in bands.of(b)}.items()
            assert max(c for _, c in shared) > (a + b) * 10 // 190 + jaccard_join.SPARE


def test_sketch_never_overstates_a_difference():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 1 << 63, rng.integers(1, 900)).astype(np.uint64)) for _ in "ab")
        bits = int(np.bitwise_count(jaccard_join._sketch(a) ^ jaccard_join._sketch(b)).sum())
        assert bits <= len(np.setxor1d(a, b))
