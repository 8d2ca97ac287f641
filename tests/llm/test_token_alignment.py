import collections
import os

import sentencepiece
from tokenizers import Tokenizer

from fanlens.llm.token_alignment import align
from tests.llm.helpers import docs_of, folder

RANKS, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def byte_values():
    """Characters that stand for bytes in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [i for i in range(256) if i not in plain]
    return {chr(i): i for i in plain} | {chr(256 + n): i for n, i in enumerate(rest)}


def plain(texts):
    """The same by the tokenizer libraries, one text and one pair at a time."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b, values = sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_values()
    groups, counts, sizes = [], collections.Counter(), []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(values[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ids_a, ids_b = [], []
        found, i, j, left, right = [], 0, 0, b"", b""
        while i < len(ids_a) or j < len(ids_b):
            if not found or len(left) == len(right):
                found.append(([], []))
            if len(left) <= len(right):
                found[-1][0].append(ids_a[i])
                left, i = left + bytes_a[i], i + 1
            else:
                found[-1][1].append(ids_b[j])
                right, j = right + bytes_b[j], j + 1
        groups.append(found)
        sizes.append((len(ids_a), len(ids_b)))
        counts.update((x[-1], y[-1]) for x, y in found)
    most = collections.defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    out = []
    for k, (found, size) in enumerate(zip(groups, sizes)):
        links = [(x[-1], y[-1]) for x, y in found]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        out.append((k, *size, len(found), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), text))
    return out


def test_equals_the_libraries(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(150).collect()]
    texts += [None, "", " ", "a", " a  b ", "\n\tx\r\n", "▁", "<s> </s> <|endoftext|> <0x41>", "naïve \U0001F600\U0001F3FD กำ", "é ﬁ  ",
              "NUL \0 inside", "same text"] + ["same text"] * 90 + ["long " * 60_000, "x" * 20_000]
    df = docs_of(spark, texts).selectExpr("*", "1 as id", "2 as key", "3 as copies", "4 as n_a", "5 as groups")
    assert sorted(map(tuple, align(df, folder(spark), RANKS, PIECES).collect())) == plain(texts)


def test_empty_table(spark):
    df = docs_of(spark, [])
    assert align(df, folder(spark), RANKS, PIECES).collect() == []
    assert [tuple(r) for r in align(docs_of(spark, [None]), folder(spark), RANKS, PIECES).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]
