"""Scores of texts by context mixing."""

import numpy as np
from pyspark.sql import functions as F

from epiframe.llm.context_mixing import BitTree, mixed_log10
from epiframe.llm.language_model import score_texts


def test_probabilities_of_all_symbols_add_up_to_one():
    pick = np.random.default_rng(4)
    trained = pick.integers(0, 7, 3_000)
    tree = BitTree(np.bincount(trained, minlength=7))
    symbols = np.concatenate([trained, np.arange(7), np.arange(7)])
    context = np.concatenate([trained[-1:], trained[:-1], np.full(7, 3), np.full(7, 99)]).astype(np.uint64)
    counted = np.arange(len(symbols)) < len(trained)
    found = mixed_log10(tree, symbols, [context, context * np.uint64(31)], counted, np.ones(len(symbols), np.int64))
    assert np.isclose((10 ** found[-14:-7]).sum(), 1, atol=1e-4) and np.isclose((10 ** found[-7:]).sum(), 1, atol=1e-4)


def test_odd_rows_groups_and_empty_tables(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "a b", "y"), (2, None, None), (3, " \n", ""), (4, "A  b\tq" + "z" * 50_000, "x")] + [(k, "a b c d", "x") for k in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").withColumn("n", F.lit(1))
    for size in (1 << 20, 10_000):
        found = score_texts(docs, F.col("doc_id") != 4, group_bytes=size).collect()
        assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found)[:6] == [(0, 3), (1, 4), (1, 4), (2, 1), (3, 1), (4, 4)]
        assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)
        assert all((r["bits_per_byte"] is None) == (r["doc_id"] == 2) for r in found)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    untrained = score_texts(docs, F.lit(False)).collect()
    assert len(untrained) == len(rows) and all(r["train_tokens"] == 0 and np.isfinite(r["score"]) for r in untrained)


def test_counts_do_not_depend_on_groups(spark):
    docs = spark.createDataFrame([(k, f"shared w{k // 2} only{k} " * 9) for k in range(40)], "doc_id long, text string")
    one, many = (
        {r["doc_id"]: (r["n_known"], round(r["base_score"], 6)) for r in score_texts(docs, F.col("doc_id") % 2 == 0, group_bytes=size).collect()}
        for size in (1 << 20, 500)
    )
    assert one == many and one[1][0] == 19


def test_following_words_are_learned_from_all_texts(spark):
    rows = [(k, f"{'red fox' if k % 2 else 'old owl'} sees w{k // 4} and w{k // 4} runs") for k in range(80)]
    rows += [(100, "red fox sees w3 and w3 runs"), (101, "runs w3 and w3 sees fox red")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (
        {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < 100, group_bytes=size).collect()} for size in (1 << 20, 100)
    )
    assert one[100] > one[101] + 3
    assert all(np.isclose(one[k], many[k]) for k in one)


def test_probabilities_of_texts_add_up_to_at_most_one(spark):
    pick = np.random.default_rng(7)
    words = ["a", "b", "c", "d", "e"]
    rows = [(k, " ".join(pick.choice(words, pick.integers(0, 4), p=[0.4, 0.3, 0.1, 0.1, 0.1]))) for k in range(400)]
    texts = [""] + [" ".join(t) for n in (1, 2, 3) for t in np.array(np.meshgrid(*[words] * n)).reshape(n, -1).T]
    docs = spark.createDataFrame(rows + [(1000 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()
    assert len(found) == 156 and 0.8 < sum(10 ** r["score"] for r in found) < 1.1
