from pyspark.sql import functions as F

from tablefuse.functions import (lenient_double, model_key, parse_count, parse_year,
                                 state_key)

NBSP = "\u00a0"

# The field values below are made up for the tests, in the shapes export files use.


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_count_accepts_padding_and_grouping(spark):
    values = [" 499 ", " 1,072 ", "1072", f"{NBSP}12{NBSP}", "1,234,567", "007"]
    assert _one(spark, parse_count, values) == [499, 1072, 1072, 12, 1234567, 7]


def test_parse_count_rejects_everything_else(spark):
    values = [None, "", "   ", "n/a", "N/A", "-", "12.5", "1 234", "unknown", "+5", "-5",
              "\t5", "99999999999999999999999", "5\n"]
    assert _one(spark, parse_count, values) == [None] * len(values)


def test_parse_year(spark):
    values = [" 2011", "2015 ", "20l5", "", None, "0", f"{NBSP}1999"]
    assert _one(spark, parse_year, values) == [2011, 2015, None, None, None, 0, 1999]


def test_lenient_double_reads_like_an_implicit_cast(spark):
    values = [" 499 ", "12.5", " 1,072 ", "1 234", f"{NBSP}5", "", "n/a", None, "\t7\t", "-3", "5."]
    assert _one(spark, lenient_double, values) == [499.0, 12.5, None, None, None, None, None, None,
                                                   7.0, -3.0, 5.0]


def test_lenient_double_reads_exponents_suffixes_and_names(spark):
    values = ["1e3", "-.5E-1", "7d", "2.5F", "0x1p3", "+0X.8P1", "Infinity", "-Infinity"]
    assert _one(spark, lenient_double, values) == [1000.0, -0.05, 7.0, 2.5, 8.0, 1.0, float("inf"), float("-inf")]
    assert str(_one(spark, lenient_double, ["NaN"])[0]) == "nan"
    assert _one(spark, lenient_double, [".", "e3", "nan", "inf", "infinity", "0x1", "1dd", "1e", "--1"]) == [None] * 9


def test_state_and_model_keys(spark):
    assert _one(spark, state_key, [f" North{NBSP}", "NORTH", "", None]) == ["north", "north", None, None]
    assert _one(spark, model_key, ["  Kumo   Swift ", "KUMO SWIFT", f"Kumo{NBSP}{NBSP}Swift", " "]) == [
        "kumo swift", "kumo swift", "kumo swift", None]
