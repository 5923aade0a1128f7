"""Column steps and the step chain."""

import datetime as dt

import pytest

from lakesmith.operators import transforms as T
from lakesmith.spec import Step, load_job

RAW = "cust_id string, email string, age string, country string"
# Made-up customer rows for the tests, with odd values on purpose.
ROWS = [("C1", "  a@x.com  ", " 31", "canada"), ("C2", "\tb@x.com ", "x", None), (None, None, None, "")]


def test_rename_keeps_position_and_ignores_missing(spark):
    df = spark.createDataFrame(ROWS, RAW)
    assert T.rename(df, "cust_id", "customer_id").columns[0] == "customer_id"
    assert T.rename(df, "nope", "other").columns == df.columns


def test_trim_only_spaces(spark):
    df = T.trim(spark.createDataFrame(ROWS, RAW), "email")
    assert [r.email for r in df.collect()] == ["a@x.com", "\tb@x.com ", None]


def test_replace_null_keeps_empty_text(spark):
    df = T.replace_null(spark.createDataFrame(ROWS, RAW), "country", "UNKNOWN")
    assert [r.country for r in df.collect()] == ["canada", "UNKNOWN", ""]


def test_upper_and_lower_are_unicode_and_idempotent(spark):
    df = spark.createDataFrame([("expédié",), ("Türkiye",)], "s string")
    up = T.upper(df, "s")
    assert [r.s for r in up.collect()] == ["EXPÉDIÉ", "TÜRKIYE"]
    assert [r.s for r in T.upper(up, "s").collect()] == ["EXPÉDIÉ", "TÜRKIYE"]
    assert [r.s for r in T.lower(df, "s").collect()] == ["expédié", "türkiye"]


def test_cast_lenient_and_names(spark):
    df = spark.createDataFrame(ROWS, RAW)
    assert [r.age for r in T.cast(df, "age", "INTEGER", "lenient").collect()] == [31, None, None]
    with pytest.raises(ValueError):
        T.cast(df, "age", "decimal")


def test_cast_strict_raises(spark):
    df = spark.createDataFrame(ROWS, RAW)
    with pytest.raises(Exception, match="malformed"):
        T.cast(df, "age", "int", "strict").collect()


def test_unknown_step_rejected_before_reading():
    with pytest.raises(ValueError, match="unknown transformation"):
        Step.from_dict({"type": "explode", "column": "x"})
    with pytest.raises(ValueError, match="unsupported target_type"):
        Step.from_dict({"type": "cast", "column": "x", "target_type": "decimal"})


def test_step_types_are_case_insensitive():
    assert Step.from_dict({"type": "UPPER", "column": "x"}).kind == "upper"


def test_chain_order_and_audit_columns(spark):
    clock = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(ROWS, RAW)
    out = T.apply_steps(df, load_job().table("customers").steps, ingested_at=clock)
    assert out.columns == ["customer_id", "email", "age", "country", "_ingested_at", "_source_layer"]
    rows = out.collect()
    assert [r.country for r in rows] == ["CANADA", "UNKNOWN", ""]
    assert {r._source_layer for r in rows} == {"bronze"}
    assert len({r._ingested_at for r in rows}) == 1


def test_audit_columns_overwrite_existing(spark):
    df = spark.createDataFrame([("x", "old")], "a string, _source_layer string")
    out = T.add_audit_columns(df, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    assert out.columns == ["a", "_source_layer", "_ingested_at"]
    assert out.first()._source_layer == "bronze"


def test_derived_replaces_in_place(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert T.derived(df, "a", "a + b").columns == ["a", "b"]
    assert T.derived(df, "a", "a + b").first().a == 3
