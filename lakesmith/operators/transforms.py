"""Column steps: rename, cast, upper, lower, trim, replace_null, derived, audit.

Each step is a ``DataFrame -> DataFrame`` function; :func:`apply_steps` folds a
list of them in order (each step sees the earlier results) and always stamps
the audit columns last.  All steps are projections made of built-in
expressions, so a whole chain collapses into one code-generated stage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.parse import parse_decimal, parse_integer, parse_iso_timestamp
from lakesmith.spec import CAST_TYPES, Step

INGESTED_AT = "_ingested_at"
SOURCE_LAYER = "_source_layer"
DEFAULT_LAYER = "bronze"


def rename(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Rename in place; a missing source column leaves the relation as it is."""
    return df.withColumnRenamed(source_col, target_col)


def cast_column(c: Column, target_type: str, mode: str = "strict") -> Column:
    """Cast to one of the accepted type names.

    ``strict`` raises on text that does not read as the target type;
    ``lenient`` gives NULL instead.  Text to numbers and timestamps goes
    through explicit grammars; other casts are Spark's own.
    """
    name = str(target_type).lower()
    if name not in CAST_TYPES:
        raise ValueError(f"unsupported target_type: {target_type!r}")
    spark_type = CAST_TYPES[name]
    strict = str(mode).lower() == "strict"
    text = c.cast("string")
    if spark_type in ("int", "bigint"):
        return parse_integer(text, spark_type, strict)
    if spark_type in ("double", "float"):
        return parse_decimal(text, spark_type, strict)
    if spark_type == "timestamp":
        return parse_iso_timestamp(text, strict)
    return c.cast(spark_type)


def cast(df: DataFrame, column: str, target_type: str, mode: str = "strict") -> DataFrame:
    field = df.schema[column]
    source = F.col(column)
    if field.dataType.typeName() != "string":
        # Non-text sources keep Spark's cast semantics.
        name = CAST_TYPES.get(str(target_type).lower())
        if name is None:
            raise ValueError(f"unsupported target_type: {target_type!r}")
        converted = source.cast(name) if mode == "strict" else source.try_cast(name)
        return df.withColumn(column, converted)
    return df.withColumn(column, cast_column(source, target_type, mode))


def upper(df: DataFrame, column: str) -> DataFrame:
    """Upper-case by Unicode rules, locale independent; white space kept."""
    return df.withColumn(column, F.upper(F.col(column)))


def lower(df: DataFrame, column: str) -> DataFrame:
    """Lower-case by Unicode rules, locale independent; white space kept."""
    return df.withColumn(column, F.lower(F.col(column)))


def trim(df: DataFrame, column: str) -> DataFrame:
    """Strip leading and trailing U+0020 spaces; other white space stays."""
    return df.withColumn(column, F.trim(F.col(column)))


def replace_null(df: DataFrame, column: str, value) -> DataFrame:
    """Replace NULL by a literal (Spark's coalesce typing applies)."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def derived(df: DataFrame, column: str, expression: str) -> DataFrame:
    """Add, or replace in place, a column from a Spark SQL expression."""
    return df.withColumn(column, F.expr(expression))


def add_audit_columns(
    df: DataFrame,
    ingested_at: _dt.datetime | None = None,
    layer: str = DEFAULT_LAYER,
) -> DataFrame:
    """Stamp ``_ingested_at`` and ``_source_layer``, overwriting same-named columns.

    A fixed ``ingested_at`` (the run's clock) gives every row of the run the
    same value, also when a lost task is recomputed.
    """
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    return df.withColumns({INGESTED_AT: stamp, SOURCE_LAYER: F.lit(layer)})


def _apply(df: DataFrame, step: Step) -> DataFrame:
    p = step.params
    handlers: dict[str, Callable[[], DataFrame]] = {
        "rename": lambda: rename(df, p["source_col"], p["target_col"]),
        "cast": lambda: cast(df, p["column"], p["target_type"], str(p.get("mode", "strict")).lower()),
        "upper": lambda: upper(df, p["column"]),
        "lower": lambda: lower(df, p["column"]),
        "trim": lambda: trim(df, p["column"]),
        "replace_null": lambda: replace_null(df, p["column"], p["value"]),
        "derived": lambda: derived(df, p["column"], p["expression"]),
        "add_audit_cols": lambda: add_audit_columns(df, p.get("ingested_at"), p.get("layer", DEFAULT_LAYER)),
    }
    return handlers[step.kind]()


def apply_steps(
    df: DataFrame,
    steps: Sequence[Step | dict],
    ingested_at: _dt.datetime | None = None,
    layer: str = DEFAULT_LAYER,
) -> DataFrame:
    """Apply ``steps`` in order, then the audit columns.

    Steps given as dicts are validated first, so an unknown type is rejected
    before any plan is built or row read.
    """
    parsed = [s if isinstance(s, Step) else Step.from_dict(s) for s in steps]
    for step in parsed:
        df = _apply(df, step)
    return add_audit_columns(df, ingested_at, layer)
