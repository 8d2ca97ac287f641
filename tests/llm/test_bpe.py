import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fanlens.llm.bpe import decode, encode, encoder, library_encoding
from tests.llm.helpers import docs_of

FOLDER = os.environ["TOKENIZER_DIR"]
MULTI, PLAIN = f"{FOLDER}/byte_bpe_multi_50k.tiktoken", f"{FOLDER}/byte_bpe_50k.tiktoken"
ODD = ["", " ", "  a", "a  b\n\n c ", "it's we're I'll '' 's' !'s \n's 'llama 'rex' 'vx 've", "x'", "'", "a\0b\0", "12a3 ½ Ⅷ",
       "　漢字 かな  é", "<|endoftext|> <|endoftext|>", "\U00010D4A\U00016D40", "🙂🙂 ’s", "w" * 3000, "ab" * 400,
       " " * 700 + "x", "\t\t\r\n x\x1f\x85y", "IT'S'S"]


@pytest.fixture(scope="module")
def library():
    return library_encoding(MULTI)


def ids(path, texts):
    return [list(memoryview(x).cast("I")) for x in encoder(path).encode(texts)]


def test_same_ids_as_the_libraries(library):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" \n\t'aelmrstvdX19.,!éß漢 ", k=rng.randint(0, 400))) for _ in range(400)]
    assert ids(MULTI, texts) == [library.encode_ordinary(t) for t in texts]
    other = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    other.encode_special_tokens = True
    assert ids(PLAIN, texts) == [e.ids for e in other.encode_batch(texts, add_special_tokens=False)]


def test_any_text(library):
    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=60), min_size=1, max_size=4))
    def same(texts):
        assert ids(MULTI, texts) == [library.encode_ordinary(t) for t in texts]

    same()


def test_round_trip_and_parts(spark, library):
    texts = [None, *ODD, None]
    df = encode(docs_of(spark, texts).selectExpr("*", "1 as ids"), MULTI, verify=True)
    df = df.select("doc_id", F.struct("ids", "offsets", "decoded"), decode(F.col("ids"), F.col("offsets"), MULTI).alias("all"),
                   decode(F.slice("ids", 3, 9), F.slice("offsets", 3, 9), MULTI).alias("part"))
    rows = df.collect()
    assert len(rows) == len(texts)
    for doc_id, t, whole, part in rows:
        data, want = (texts[doc_id] or "").encode(), library.encode_ordinary(texts[doc_id] or "")
        assert t.ids == want and whole == data == t.decoded
        assert part == b"".join(map(library.decode_single_token_bytes, want[2:11]))
        assert all(data[a:].startswith(library.decode_single_token_bytes(i)) for i, a in zip(t.ids, t.offsets))
    assert encode(docs_of(spark, []), MULTI).collect() == []
