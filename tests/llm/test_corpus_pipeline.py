import corpus_pipeline
from tests.llm.helpers import docs_of


def test_stages_on_the_smallest_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema == docs.schema, name
        assert docs_of(spark, []).select(docs.columns).count() == stage(spark, docs.limit(0), sf001).count() == 0
    packed = corpus_pipeline.run(spark, sf001)
    ids = packed.select("doc_id").distinct()
    assert 0.5 * before < ids.count() < before
    assert ids.join(docs, "doc_id", "left_anti").count() == 0


def test_near_copies_go_from_80_percent_on(spark, sf001):
    """Made-up texts of 104 words: 100 shingles of five words, of which each replaced word changes five."""
    words = [f"word{i}" for i in range(104)]

    def changed(*places):
        return " ".join(f"other{i}" if i in places else w for i, w in enumerate(words))

    texts = [changed(), changed(50), changed(30, 70), changed(10, 40, 60, 90), None]
    kept = corpus_pipeline.keep_distinct(spark, docs_of(spark, texts), sf001)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]
