import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from epiframe.functions import count_sql, is_whole_count, pct, to_count
from epiframe.functions.names import normal_name, normal_name_value


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text,expected",
    [("", 0), (" ", 0), (" 12 ", 12), ("-3", -3), ("+7", 7), (None, None), ("9223372036854775807", 9223372036854775807)],
)
def test_to_count_reads_whole_numbers(spark, text, expected):
    assert _one(spark, to_count, text) == expected


@pytest.mark.parametrize("text", ["12.0", "1,000", "abc", "NaN", "3e4", "١٢", "99999999999999999999", "+"])
def test_to_count_fails_on_other_text(spark, text):
    with pytest.raises(PySparkException):
        _one(spark, to_count, text)


def test_lenient_count_gives_null(spark):
    assert _one(spark, lambda c: to_count(c, strict=False), "12.0") is None


@pytest.mark.parametrize(
    "text,expected",
    [("", True), ("  ", True), (" -12 ", True), ("12.0", False), ("1,204", False), ("²", False), (None, None), ("\t1", False)],
)
def test_is_whole_count(spark, text, expected):
    assert _one(spark, is_whole_count, text) == expected


def test_count_sql_matches_expression(spark):
    df = spark.createDataFrame([(" 5",), ("",), (None,), ("-2",)], "total_deaths string")
    got = [r[0] for r in df.selectExpr(f"{count_sql('total_deaths')} AS n").collect()]
    want = [r[0] for r in df.select(to_count("total_deaths")).collect()]
    assert got == want == [5, 0, None, -2]


def test_pct_divides_first_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 0.0), (None, 3.0), (3, None), (1, 3.0)], "a long, b double")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [50.0, None, None, None, (1 / 3) * 100]


def test_normal_name(spark):
    # Made-up names: decomposed accent, odd spacing and case.
    raw = ["  Cafe\u0301   Town ", "caf\u00e9 town", "Other"]
    assert normal_name_value(raw[0]) == normal_name_value(raw[1]) == "café town"
    df = spark.createDataFrame([(r,) for r in raw + [None]], "location string")
    got = [r[0] for r in df.select(normal_name("location")).collect()]
    assert got == ["café town", "café town", "other", None]
