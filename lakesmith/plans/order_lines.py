"""Jobs over versions of order lines (``order_line_versions``).

The key is composite, (order_id, line_item_id), with NULL equal to NULL in
each part; versions are ordered by time and then by the writer's counter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import reference_sql as R
from lakesmith.functions.hashing import row_hash, value_order
from lakesmith.operators.dedup import Deduplication, best_rows
from lakesmith.plans.common import FIRST_RUN_CUTOFF, loaded_before, raw
from lakesmith.plans.silver import run_batch
from lakesmith.session import new_run_dir
from lakesmith.spec import Action, Rule, TableSpec
from lakesmith.streaming.store import KeyedTable

SOURCE = "order_line_versions"
LINE_KEY = ("order_id", "line_item_id")
LINE_HASH_COLUMNS = ("order_id", "line_item_id", "updated_at", "version_number", "payload")


def newest_first() -> list[Column]:
    return [F.col("updated_at").desc_nulls_last(), F.col("version_number").desc_nulls_last()]


LINE_RULES = (
    Rule("has_key", "order_id IS NOT NULL AND line_item_id IS NOT NULL", Action.parse("DROP")),
    Rule("has_payload", "payload IS NOT NULL", Action.parse("Warn")),
    Rule("has_version", "version_number > 0", Action.parse(None)),
)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw(spark, base_dir, SOURCE)


def dedup_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version per line: latest time, then highest version, then hash."""
    return best_rows(_lines(spark, base_dir), LINE_KEY, newest_first())


def dedup_configured(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest version per line, a missing one above all, then the earliest time, then the hash."""
    order = (F.col("version_number").desc_nulls_first(), F.col("updated_at").asc_nulls_last())
    return Deduplication(LINE_KEY, order).apply(_lines(spark, base_dir))


def dedup_without_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """As dedup_composite but without a hash column; ties at the top resolve either way."""
    return best_rows(_lines(spark, base_dir), LINE_KEY, newest_first(), hashed=False)


def expect_rule_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixed-case and missing actions; rows breaking the drop rule are removed.

    Runs through the cleanup job, which records passed and failed counts for
    all three rules.
    """
    lines = _lines(spark, base_dir)
    spec = TableSpec("order_lines", SOURCE, LINE_KEY, "updated_at", rules=LINE_RULES, arrival_column="loaded_at")
    job = run_batch(spark, spec, lines, new_run_dir(spark, "order-lines-rules"), curate=False)
    return job.staging().select(*lines.columns)


def line_upsert_order():
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("version_number").desc_nulls_last(),
        row_hash(LINE_HASH_COLUMNS).asc(),
        F.col("loaded_at").asc(),
        *value_order(LINE_HASH_COLUMNS),
    ]


def cdc_upsert_scd1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two batches (loads before 2024, then the rest) merged into a current-state table."""
    lines = _lines(spark, base_dir)
    current = KeyedTable(spark, new_run_dir(spark, "order-lines-upsert"), lines.schema, LINE_KEY, line_upsert_order)
    first = loaded_before("loaded_at", FIRST_RUN_CUTOFF)
    current.upsert(lines.filter(first), 0)
    current.upsert(lines.filter(~first), 1)
    return current.current()


# Reference SQL (DuckDB dialect) ----------------------------------------------------

_L = "order_line_versions"
_ALL_HASH = R.hash_of(["order_id", "line_item_id", "updated_at", "version_number", "payload", "loaded_at"],
                      instants=["updated_at", "loaded_at"])
_ALL_VALUES = R.value_order(["order_id", "line_item_id", "updated_at", "version_number", "payload", "loaded_at"])
_LINE_HASH = R.hash_of(list(LINE_HASH_COLUMNS), instants=["updated_at"])


def _dedup_lines_sql(order: str) -> str:
    return f"""
SELECT order_id, line_item_id, updated_at, version_number, payload, loaded_at, h AS _dedup_row_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_item_id ORDER BY {order}, h, {_ALL_VALUES}) AS n
  FROM (SELECT *, {_ALL_HASH} AS h FROM {_L}) t) r WHERE n = 1"""


DEDUP_COMPOSITE_SQL = _dedup_lines_sql("updated_at DESC NULLS LAST, version_number DESC NULLS LAST")
DEDUP_CONFIGURED_SQL = _dedup_lines_sql("version_number DESC NULLS FIRST, updated_at ASC NULLS LAST")
EXPECT_RULE_SET_SQL = f"SELECT * FROM {_L} WHERE order_id IS NOT NULL AND line_item_id IS NOT NULL"
CDC_UPSERT_SCD1_SQL = f"""
SELECT order_id, line_item_id, updated_at, version_number, payload, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_item_id
                               ORDER BY updated_at DESC NULLS LAST, version_number DESC NULLS LAST,
                                        {_LINE_HASH}, loaded_at, {R.value_order(LINE_HASH_COLUMNS)}) AS n
  FROM {_L}) r WHERE n = 1"""
