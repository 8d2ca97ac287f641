import random

import numpy as np
from pyspark.sql import functions as F

from fanlens.llm import language, quality_classifier
from tests.llm.helpers import docs_of

SYLLABLES = {"en": "th er ing on the an re ed nd ha", "de": "ein sch ung ich der über ge ver ß ach", "fr": "eau que é ai ou les è ment oi ç"}


def invented(rng, lang, n):
    """Made-up prose of one language's syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(500)]
    texts = [invented(rng, lang, rng.randint(3, 80)) for lang in langs]
    texts[:6] = [None, "", "12 + 3 = 15 !", "漢字", invented(rng, "en", 30_000), "é"]
    langs[4] = "en"
    df = docs_of(spark, texts).drop("lang").join(spark.createDataFrame(list(enumerate(langs)), "doc_id bigint, lang string"), "doc_id")
    model = language.fit(df.where("doc_id >= 250"))
    found = {r[0]: r[1] for r in df.select("doc_id", language.identify(F.col("text"), model)).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and found[3].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in found.values())
    assert np.mean([found[i].lang_pred == langs[i] for i in (4, *range(6, 250))]) >= 0.98
    nothing = language.fit(df.limit(0))
    assert {tuple(r[0]) for r in df.select(language.identify(F.col("text"), nothing)).collect()} == {("und", 0.0)}


def test_more_languages_than_one_mask_holds():
    rng = np.random.default_rng(2)
    masks, sets = np.zeros((2, language.CELLS), np.uint64), []
    for i in range(70):
        own = language.ngrams(["".join(map(chr, rng.integers(97, 123, 400)))])[0]
        sets.append(own)
        for probe in language.PROBES:
            masks[i // 64][language._cells(own, probe)] |= np.uint64(1 << i % 64)
    model = language.Filter([str(i) for i in range(70)], masks, np.zeros(70))
    texts = [own.view(np.uint8).reshape(-1, 4)[:, 0].tobytes().decode() for own in sets]
    assert model.predict(texts)[0] == model.languages


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for _ in range(600):
        text, good = invented(rng, "en", rng.randint(20, 200)), rng.random() < 0.8
        if not good:  # made-up junk: marks after every word, or each word said again and again
            text = text.replace(" ", "### ") if rng.random() < 0.5 else " ".join(w for x in text.split() for w in [x] * 7)
        texts.append(text)
        labels.append(int(good))
    df = docs_of(spark, texts).join(spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, quality int"), "doc_id")
    model = quality_classifier.fit(df.where("doc_id < 400"))
    rows = df.where("doc_id >= 400").select("quality", quality_classifier.score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.7) == r.quality for r in rows]) >= 0.98
    odd = docs_of(spark, [None, "", "\n", "w" * 300_000, "a"]).select(quality_classifier.score(F.col("text"), model).alias("s")).collect()
    assert len(odd) == 5 and all(0 <= r.s <= 1 for r in odd) and odd[0] == odd[1] == odd[2]


def test_quality_without_rows_or_with_one_label(spark):
    df = docs_of(spark, ["a b", "c d", None]).withColumn("quality", F.lit(1))
    one, none = quality_classifier.fit(df), quality_classifier.fit(df.limit(0))
    assert one.scores(["a", ""]).min() > 0.7 and none.scores(["a", ""]).tolist() == [0.5, 0.5]
    assert quality_classifier.fit(df.withColumn("quality", F.lit(None).cast("int"))).scores(["a"]).tolist() == [0.5]
