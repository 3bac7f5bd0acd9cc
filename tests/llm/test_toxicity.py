"""Toxicity learned and scored through Spark. Words, insults and labels are made up for the test."""

import random

from pyspark.sql import functions as F

from epiframe.llm.toxicity import fit_toxicity, toxicity_score


def test_held_out_texts_are_told_apart_and_odd_rows_scored(spark):
    pick = random.Random(8)
    plain = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 8))) for _ in range(500)]
    texts = []
    for k in range(600):
        words = pick.choices(plain, k=pick.randint(5, 150))
        if k % 4 == 0:
            words.insert(pick.randrange(len(words)), pick.choice(["grumblo", "snarfik", "Snarfik!"]))
        texts.append((k, " ".join(words)))
    odd = [(900, None), (901, ""), (902, " \n"), (903, "a " * 100_000 + "snarfik"), texts[0], texts[0], (None, texts[1][1])]
    docs = spark.createDataFrame([(*t, "clash", 1) for t in texts + odd], "doc_id long, text string, toxic string, score int")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (5, None), (7, 0)], "doc_id long, toxic int")
    score = toxicity_score(spark, fit_toxicity(docs, labels))
    found = docs.select("doc_id", score("text").alias("p")).collect()
    assert len(found) == len(texts) + len(odd) and all(0 <= r["p"] <= 1 for r in found)
    held_out = [(r["doc_id"] % 4 == 0, r["p"] >= 0.5) for r in found if r["doc_id"] is not None and 400 <= r["doc_id"] < 600]
    assert sum(toxic and said for toxic, said in held_out) >= 45 and sum(said and not toxic for toxic, said in held_out) <= 5
    assert {r["doc_id"]: r["p"] >= 0.5 for r in found if r["doc_id"] in (900, 901, 902, 903)} == {900: False, 901: False, 902: False, 903: True}


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    score = toxicity_score(spark, fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert docs.select(score("text")).first()[0] < 1e-9
    assert docs.where(F.lit(False)).select(score("text")).count() == 0
