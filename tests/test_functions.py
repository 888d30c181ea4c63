import datetime as dt

import pytest
from pyspark.sql import functions as F
from paddock.functions import (
    clean_text,
    date_key,
    decade_of_year,
    duration_to_ms,
    full_name,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_durations_need_two_second_digits_and_three_decimals(spark):
    assert one_column(spark, ["58", "1:27", "1:27.4", "5.123", "1:7.123", "12:05.001"], duration_to_ms) == [
        None, None, None, None, None, 725001]


def test_durations(spark):
    got = one_column(spark, ["1:27.452", "58.123", " 1:34.722 ", "", "\\N", None, "1:02:03.456", "abc", "0:59.9995"],
                     duration_to_ms)
    assert got == [87452, 58123, 94722, None, None, None, None, None, None]


def test_clean_text_and_names(spark):
    assert one_column(spark, ["  a ", "\\N", "", " \\N ", None, "b"], clean_text) == ["a", None, None, None, None, "b"]
    df = spark.createDataFrame([("Ann ", " Lee"), ("\\N", "X"), (None, "Y"), ("Z", "")], "f string, s string")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == ["Ann Lee", None, None, None]


def test_date_key_and_decade(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 2),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20240302, None]
    assert [r[0] for r in df.select(date_key("d", missing=-1)).collect()] == [20240302, -1]
    assert one_column(spark, [2024, 1950, 1989], decade_of_year, "int") == ["2020s", "1950s", "1980s"]
