"""Small tables and folders for the tests."""

from fanlens.session import run_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs_of(spark, texts, start=0):
    """A documents table of the given texts, numbered from ``start``."""
    return spark.createDataFrame([(start + i, t, "en", "test", len(t or "")) for i, t in enumerate(texts)], DOCS)


def folder(spark):
    return run_dir(spark, "test")
