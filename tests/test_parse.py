"""Strict parsers: exactly the accepted text forms read, everything else NULL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakesmith.functions.parse import iso_timestamp_sql, parse_decimal, parse_integer, parse_iso_timestamp


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_integer_forms(spark):
    values = ["42", " 33", "42 ", "+7", "-1", "007", "", "  ", None, "1.5", "3e1", "abc", "2147483648",
              "-2147483648", "4 2", "\t5\n"]
    got = _one(spark, values, parse_integer)
    assert got == [42, 33, 42, 7, -1, 7, None, None, None, None, None, None, None, -2147483648, None, 5]


def test_decimal_forms(spark):
    values = ["175.00", " 45.00 ", "0099.50", "1e3", "-5", "+.5", "5.", "--5", "12,50", "$15.00", "",
              "abc", "1.2.3", "N/A", None, "1E-2", "0.00"]
    got = _one(spark, values, parse_decimal)
    assert got == [175.0, 45.0, 99.5, 1000.0, -5.0, 0.5, 5.0, None, None, None, None, None, None, None, None,
                   0.01, 0.0]


def test_iso_timestamp_forms(spark):
    values = ["2024-01-15 10:30:00", "2024-01-15T10:30:00", "2024-01-15", "2024-01-15 10:30:00.123456",
              "2023-02-30", "31/12/2024 10:00", "yesterday", "", None, "2024-01-15 10:30", " 2024-01-15",
              "2024-01-15\n", "2024-01-15 10:30:00\r\n"]
    got = _one(spark, values, parse_iso_timestamp)
    utc = dt.timezone.utc

    def at(*a):
        return dt.datetime(*a, tzinfo=utc).astimezone().replace(tzinfo=None)

    assert got[:4] == [at(2024, 1, 15, 10, 30), at(2024, 1, 15, 10, 30), at(2024, 1, 15),
                       at(2024, 1, 15, 10, 30, 0, 123456)]
    assert got[4:] == [None] * 9


def test_strict_integer_raises_on_malformed(spark):
    df = spark.createDataFrame([("12",), ("x",)], "t string")
    with pytest.raises(Exception, match="malformed"):
        df.select(parse_integer(F.col("t"), strict=True)).collect()


def test_strict_keeps_nulls(spark):
    df = spark.createDataFrame([("12",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_integer(F.col("t"), strict=True)).collect()] == [12, None]


def test_iso_timestamp_as_sql_reads_the_same(spark):
    texts = ["2024-01-15 10:30:00", "2024-01-15\n", "2024-01-15\r\n", "2024-1-15", None]
    assert [x is not None for x in _one(spark, texts, lambda c: F.expr(iso_timestamp_sql("t")))] == [True, False, False, False, False]
