"""The whole pipeline over small made-up tables with null, empty and repeated rows, and over none."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, root, docs, items):
    spark.createDataFrame(docs, DOCS).coalesce(2).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").coalesce(1).write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect(spark, scratch):
    chance = random.Random(11)
    words = {"en": "the of and house water people river under when they".split(), "de": "der die und haus wasser leute fluss unter wenn sie".split()}
    text = lambda lang, n=40: " ".join(f"{chance.choice(words[lang])}{chance.choice(['', 's', 'en', 'ing'])}" for _ in range(n))
    passage = "a question that only the made up benchmark asks and nobody else ever would"
    docs = [(i, text(lang), lang, "small" if i % 10 == 0 else "large", None) for i, lang in enumerate(["en", "de"] * 30)]
    docs += [(100, docs[0][1], "en", "large", 1), (101, docs[0][1] + " more", None, None, 1), (102, f"{text('en')} {passage} {text('en')}", "en", "large", 1),
             (103, None, "en", "large", 0), (104, "", None, None, None), (105, "1234 !!", "en", "large", 7)]
    found = corpus_pipeline.run(spark, write(spark, scratch, docs, [("q1", passage), ("q2", None), (None, "")]))
    rows = sorted(found.collect(), key=lambda r: r.start)
    held = {r.doc_id for r in rows}
    assert set(range(1, 60)) <= held and len(held & {0, 100, 101}) == 1 and not held & {102, 103, 104, 105}
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    ids = [r.doc_id for r in rows]
    assert ids != sorted(ids)


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [], [])).collect() == []
