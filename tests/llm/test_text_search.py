"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

from epiframe.llm import text_search
from epiframe.llm.text_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 100 - 90 + (90 * c.total() * n_docs) // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if c[t]
            )
            if score and i is not None:
                scored.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_ranks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(text_search, "SHARD_CELLS", 20_000)  # many shards, so that blocks are skipped
    monkeypatch.setattr(text_search, "QUERY_BLOCK", 30)
    pick = random.Random(6)
    vocabulary = [f"{c}{k}" for k in range(150) for c in ("w", "É", "q")]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    docs = [(900, None), (901, ""), (902, "..."), (903, "w1 " * 20_000), (None, "w7 q7")]
    docs += [(i, pick.choice([" ", "-", ", "]).join(pick.choices(vocabulary, weights, k=pick.randint(1, 90)))) for i in range(700)]
    docs += [docs[50], docs[50], (951, docs[60][1]), (952, docs[60][1])]
    queries = [(i, " ".join(pick.choices(vocabulary, weights, k=pick.randint(1, 25))).upper()) for i in range(40)]
    queries += [(100 + i, docs[40 + i][1]) for i in range(30)] + [(200, None), (201, "none-of-these"), (202, "")]
    table = spark.createDataFrame([(i, t, 1, "clash") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(3)
    found = search_documents(table, spark.createDataFrame([*queries, queries[0]], "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, queries, 7))


def test_empty_tables_have_no_results(spark):
    docs, none = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([(1, 1, "one two")], []))
    assert search_documents(none, docs).count() == search_documents(docs, none).count() == 0
