import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fanlens.llm import packing
from fanlens.llm.packing import Capacity, best_fit, pack, pack_documents
from tests.llm.helpers import docs_of, folder

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"


def check_places(rows, tokens):
    """Pieces of a sequence lie side by side from 0 and within its size; returns their number."""
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= tokens
    return len(by)


def test_documents(spark):
    rng = random.Random(2)
    texts = [None, "", "x", "<|endoftext|>", "word " * 9000, "word " * 2047, "word " * 2048,
             *(" ".join(rng.choices(["an", "odd", "thhethea", "12", "é!"], k=rng.randint(1, 1500))) for _ in range(300))]
    rows = pack_documents(docs_of(spark, texts), RANKS, folder(spark)).collect()
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    want, total = set(), 0
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        first = len(ids) % 2048 or 2048
        for k, a in enumerate([0, *range(first, len(ids), 2048)]):
            part = ids[a:first if k == 0 else a + 2048]
            want.add((i, k, a, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    assert check_places(rows, 2048) <= -(-total // 2048) + 2


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 2000)
    capacity = Capacity(100, 4, 4000, (1, 0.5, 0.5), rule)
    bins, offsets = best_fit(lengths, capacity)
    tokens, cost = np.bincount(bins, lengths), np.bincount(bins, lengths ** 2.0)
    count = np.bincount(bins)
    assert tokens.max() <= 100 and count.max() <= 4 and cost[count > 1].max() <= 4000 and count.min() == 1
    assert (offsets[np.argsort(-lengths, kind="stable")[0]] == 0)


def test_attention_cost_counts_in_the_choice():
    """The last piece fits both sequences: 28 tokens would stay free in the second and 48 in the first, but
    the first has far less attention cost left."""
    bins, _ = best_fit(np.array([1500, 770, 750, 500]), Capacity())
    assert bins.tolist() == [0, 1, 1, 0]


def test_groups_repeats_clashing_names_and_bad_lengths(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 50)
    items = spark.range(400).selectExpr("id", "id % 40 + 1 as length", "'x' as offset", "null as sequence_id")
    rows = pack(items.union(items), ["id"], Capacity(64)).collect()
    assert len(rows) == 800 and check_places(rows, 64) <= 800 * 20.5 / 64 * 1.1
    assert pack(items.limit(0), ["id"]).collect() == []
    with pytest.raises(Exception, match="between 1 and 20"):
        pack(items, ["id"], Capacity(20)).collect()
    assert pack_documents(docs_of(spark, []), RANKS, folder(spark)).collect() == []
