"""Repeated passages against brute force over all windows, on texts made up for the test."""

import random

import pytest

from epiframe.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, size):
    """Kept words of each row: those in no window that also starts in a row with a smaller id."""
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - size + 1 if i is not None else 0):
            w = tuple(words[k : k + size])
            first[w] = min(i, first.get(w, i))
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - size + 1 if i is not None else 0):
            if first[tuple(words[k : k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    vocabulary = [f"w{k}" for k in range(60)] + ["Ab", "aB", "é"]
    passages = [[pick.choice(vocabulary) for _ in range(pick.randint(9, 60))] for _ in range(6)]
    out = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "same " * 300), (905, "same " * 40), (906, "x" * 70_000)]
    for i in range(120):
        words = []
        for _ in range(pick.randint(0, 6)):
            words += pick.choice(passages) if pick.random() < 0.4 else [pick.choice(vocabulary) for _ in range(pick.randint(1, 30))]
        out.append((pick.randrange(10_000), "  ".join(words)))
        if pick.random() < 0.3 and words:
            words[pick.randrange(len(words))] = "edit"
            out.append((pick.randrange(10_000), "\n".join(words)))
    return [*out, out[20], (out[21][0], out[30][1]), (None, out[20][1]), (None, out[20][1])]


@pytest.mark.parametrize("size", [10, 7])
def test_kept_words_equal_brute_force(spark, rows, size):
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, start string, n int")
    found = [tuple(r) for r in remove_repeated_passages(table, size=size).collect()]
    assert sorted(found, key=str) == sorted(brute_force(rows, size), key=str)
    assert sum(r[2] for r in found) > 500


def test_an_empty_table_has_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
