"""What the corpus jobs make of their operators' results (digests, span lists, rules), against plain versions."""

import hashlib
import os
import zlib

import pytest

from fanlens.llm import jobs
from fanlens.llm.bpe import library_encoding
from tests.llm.helpers import docs_of
from tests.llm.test_centroid_clustering import SCHEMA
from tests.llm.test_centroid_clustering import plain as plain_clusters
from tests.llm.test_secret_scan import plain as plain_spans
from tests.llm.test_token_alignment import plain as plain_alignment
from tests.llm.test_url_filter import plain as plain_verdict

# The secrets are made up for the test.
TEXTS = [None, "", " ", "naïve 🙂 text\n\n it's", "password: hunter22, api_key=abcdef123 " + "0a" * 13, "AKIA" + "Q7" * 9 + " token = 'x1'",
         "same words here", "same words here", "secret=" + "ab" * 20, "long text " * 3000]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with the documents above, one of them twice."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = docs_of(spark, TEXTS)
    docs.union(docs.where("doc_id = 4")).write.parquet(f"{folder}/documents.parquet")
    return folder


def by_id(df):
    rows = df.collect()
    out = {r[0]: tuple(r[1:]) for r in rows}
    assert all(out[r[0]] == tuple(r[1:]) for r in rows)
    return out, len(rows)


def test_token_digests(spark, tables):
    library = library_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    want = {}
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        want[i] = (len(ids), sha(",".join(map(str, ids))), sha((text or "").encode()))
    assert by_id(jobs.token_round_trip(spark, tables)) == (want, len(TEXTS) + 1)


def test_secret_counts_and_places(spark, tables):
    kinds, want = ["assign", "access", "hex"], {}
    for i, text in enumerate(TEXTS):
        found = plain_spans(text or "")
        listed = ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in found)
        want[i] = (*(sum(k == n for _, k, _ in found) for n in range(3)), sha(listed), listed)
    assert by_id(jobs.document_secrets(spark, tables)) == (want, len(TEXTS) + 1)
    assert want[4][:3] == (2, 0, 1) and want[5][:3] == (0, 1, 0)


def test_alignment_digests(spark, tmp_path):
    docs_of(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    want = {i: (*numbers, sha(groups) if groups else "") for i, *numbers, groups in plain_alignment(TEXTS)}
    assert by_id(jobs.tokenizer_agreement(spark, str(tmp_path)))[0] == want


def test_held_out_quarter(spark):
    rows = docs_of(spark, ["x"] * 400).select("doc_id", jobs.held_out()).collect()
    assert [r[1] for r in rows] == [zlib.crc32(str(r[0]).encode()) % 4 == 2 for r in rows]


def test_page_verdicts(spark, tmp_path):
    urls = [None, "no host", "https://a.example.org/es/1", "http://EXAMPLE.org/en/17?x=/", "https://example.org/fr/", "http://b.com/de/#x", "http://b.com/fr/2",
            "http://b.com/it/", "https://notexample.org/es/", "http://com/de", "http://a.Casino.net/x", "http://casino.org/", "http://casino.com/fr/", "http://casino.com/it/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got, _ = by_id(jobs.judged_pages(spark, str(tmp_path)))
    listed = {10: "a.casino.net/", 13: "casino.com/"}  # the fixed rules decide about the two between
    want = {i: plain_verdict(u, jobs.URL_RULES) for i, u in enumerate(urls)}
    assert got == {i: (*w[:3], "block" if i in listed else w[3], listed.get(i)) for i, w in want.items()}
    assert [got[i][3] for i in (2, 3, 4, 5, 6, 8)] == ["block", "block", "allow", "block", "allow", "allow"]


def test_cluster_totals_and_centroid_digests(spark, tmp_path):
    rows = [(i, [((i * 37 + j * 11) % 101) / 50 - 1 for j in range(64)]) for i in range(150)] + [(900, None), (901, [1.0])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    want = plain_clusters(rows, 40, 5, 64)
    own = {c: sum(d for _, n, d, _ in want if n == c) for _, c, _, _ in want}
    got, _ = by_id(jobs.vector_clusters(spark, str(tmp_path)))
    assert got == {i: (c, d, own[c], sum(own.values()), sha(",".join(map(str, centroid)))) for i, c, d, centroid in want}
