"""The stages of the corpus pipeline on made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def rows(spark, texts):
    return spark.createDataFrame([(i, t, lang, "web", 1) for i, t, lang in texts], SCHEMA)


def test_near_copies_leave_one_row_each_and_no_text_is_lost(spark):
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(60)) for _ in range(40)]
    near = texts[0] + " end"
    given = [(i, t, "en") for i, t in enumerate(texts)]
    given += [(3, texts[3], "en")] * 2 + [(None, texts[4], "en")] * 2 + [(None, "only here and nowhere else at all", "en")] * 3  # repeated and missing ids
    given += [(1, near, "en"), (0, "another text that shares the first one's id", "en"), (None, None, None), (50, "", "en")]
    kept = corpus_pipeline.keep_one_of_similar(spark, rows(spark, given), "")
    assert kept.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    want = [(i, t) for i, t in enumerate(texts)] + [(None, "only here and nowhere else at all"), (0, given[-3][1]), (None, None), (50, "")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_each_row_is_judged_by_its_own_language(spark):
    draw, parts = random.Random(2), {"aa": ["ba", "ko", "ti"], "bb": ["zu", "xe", "wy"]}
    given = [(i // 2, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20)), lang) for i in range(200) for lang in ("aa" if i % 4 else "bb",)]
    junk = [(5, "一十" * 200, None), (6, None, "aa"), (None, "", "bb"), (7, "七" * 300, None)]
    kept = corpus_pipeline.keep_known_languages(spark, rows(spark, given + junk), "")
    assert sorted((r.doc_id, r.text, r.lang) for r in kept.collect()) == sorted(given)


def test_all_stages(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 0 and packed.where("length > 4096 OR length * 4 != octet_length(ids)").isEmpty()
    # A document is read once or in several epochs, always whole.
    whole = packed.groupBy("doc_id").agg(F.max("doc_tokens").alias("once"), F.sum("length").alias("all"))
    assert whole.where("all % once != 0").isEmpty()
