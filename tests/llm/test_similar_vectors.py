"""Odd tables of vectors."""

from epiframe.llm.similar_vectors import similar_vectors


def test_repeated_rows_extra_columns_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], "clash", 5), (1, [1.0, 0.0], "clash", 5), (2, [0.0, 1.0], "", 0), (3, [2.0, 0.01], "", 0), (4, None, "", 0), (5, [], "", 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string, n_links int")
    found = sorted(tuple(r) for r in similar_vectors(table).collect())
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True), (3, 2, 1, False), (4, 0, 4, True), (5, 0, 5, True)]
    assert similar_vectors(table.limit(0)).count() == 0
