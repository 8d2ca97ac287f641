"""The corpus jobs by name: each applies one operator to a whole table of ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm import html_extraction, language, license_scan, quality_classifier, secret_scan, url_filter
from fanlens.llm.bpe import encode
from fanlens.llm.centroid_clustering import cluster
from fanlens.llm.components import written
from fanlens.llm.compression_rules import quality_rules
from fanlens.llm.jaccard_join import similar_groups
from fanlens.llm.packing import pack_documents
from fanlens.llm.token_alignment import align
from fanlens.llm.topk_search import search
from fanlens.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _ranks(folder: str | None, name: str) -> str:
    """A rank file in ``folder``, by default the one that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to 90 % or more."""
    return similar_groups(_table(spark, data_dir, "documents"), run_dir(spark, "near_copy_groups"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents' ids and of the bytes decoded from them, to compare
    a corpus before and after it is stored as tokens."""
    ranks = _ranks(tokenizers, "byte_bpe_multi_50k.tiktoken")
    docs = encode(_table(spark, data_dir, "documents"), ranks, verify=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return docs.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents, tokenised, in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), _ranks(tokenizers, "byte_bpe_50k.tiktoken"),
                          run_dir(spark, "packed_sequences"))


def held_out() -> Column:
    """A quarter of the documents, by id, from which nothing is learned: predictions for them show
    true accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*")


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.Model:
    """The classifier of ``labels.quality``, fitted on documents that are not held out."""
    labels = _table(spark, data_dir, "labels").where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    # The labels of the sample are few, so that only the documents' own rows are searched for them.
    sample = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(quality_classifier.SAMPLE)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_classifier.fit(docs.join(F.broadcast(sample), "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches 0.7."""
    score = quality_classifier.score(F.col("text"), quality_model(spark, data_dir))
    return (_table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, compression and the resulting verdict for every document."""
    return _table(spark, data_dir, "documents").select("doc_id", quality_rules(F.col("text")).alias("q")).select("doc_id", "q.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document, places also as a digest to compare scans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s.kind == kind)).cast("bigint")

    docs = _table(spark, data_dir, "documents").select("doc_id", secret_scan.scan(F.col("text")).alias("s"))
    base = F.filter("s", lambda s: s.kind != "checked")
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                       F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document with their coverage, an empty list where there is none."""
    return _table(spark, data_dir, "documents").select("doc_id", license_scan.scan(F.col("text")).alias("licenses"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products with any other vector for every fiftieth vector."""
    return search(_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector with its distance, how tight the clusters are, and a digest of each centroid."""
    folder = run_dir(spark, "vector_clusters")
    placed = written(cluster(_table(spark, data_dir, "embeddings"), folder).withColumn(
        "centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)).drop("centroid"),
        f"{folder}/placed")
    totals = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.crossJoin(totals.agg(F.sum("cluster_inertia").alias("inertia")))
    return placed.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def tokenizer_agreement(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, to judge how well models that use them can
    learn from each other."""
    def digest(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))

    return align(_table(spark, data_dir, "documents"), run_dir(spark, "tokenizer_agreement"), _ranks(tokenizers, "byte_bpe_50k.tiktoken"),
                 _ranks(tokenizers, "piece_bpe_32k.model"), groups=digest).withColumnRenamed("groups", "groups_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    text = html_extraction.extract(F.col("html"))
    return _table(spark, data_dir, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged_pages(spark: SparkSession, data_dir: str, rules: dict[str, str] | None = None) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path. Where none fits, pages of hosts with
    unwanted words in their names are blocked; ``listed`` is the host that was."""
    pages = _table(spark, data_dir, "pages")
    fixed = url_filter.publish(spark, URL_RULES if rules is None else rules)
    hosts = url_filter.publish(spark, url_filter.unwanted_hosts(pages))
    judged = pages.select("page_id", url_filter.judge(F.col("url"), fixed).alias("j"), url_filter.judge(F.col("url"), hosts).alias("l"))
    open_ = F.col("j.rule").isNull()
    return judged.select("page_id", "j.host", "j.path", "j.rule", F.when(open_, F.col("l.verdict")).otherwise(F.col("j.verdict")).alias("verdict"),
                         F.when(open_, F.col("l.rule")).alias("listed"))
