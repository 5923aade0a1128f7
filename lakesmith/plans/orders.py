"""Order jobs over the raw order versions table (``bronze_orders``).

Column steps, table DDL and appends, rule variants, the order cleanup job,
diagnostics of arrival order and repeats, history, change feeds and an
out-of-order incremental upsert.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import reference_sql as R
from lakesmith.functions.hashing import hash_order
from lakesmith.functions.parse import iso_timestamp_sql, parse_iso_timestamp
from lakesmith.operators import transforms as T
from lakesmith.operators.changes import change_rows, history_ranges
from lakesmith.operators.dedup import with_row_hash
from lakesmith.operators.profile import max_over_earlier
from lakesmith.plans.common import EARLIER_STATE_CUTOFF, loaded_before, raw, table_spec
from lakesmith.plans.silver import SilverJob, curated_order, run_batch, stage
from lakesmith.session import list_children, new_run_dir, run_clock
from lakesmith.sources.tables import append_rows as append_into
from lakesmith.sources.tables import create_schema, create_table
from lakesmith.spec import Action, Rule
from lakesmith.streaming.store import KeyedTable

SOURCE = "bronze_orders"
SOURCE_COLUMNS = ("order_id", "customer_id", "amount", "status", "order_timestamp")
ORDER_HASH_COLUMNS = ("order_id", "customer_id", "amount", "status", "order_timestamp")


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw(spark, base_dir, SOURCE)


# Scans, DDL and column steps ---------------------------------------------------------

def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source columns of every raw order row (loaded_at not projected)."""
    return _orders(spark, base_dir).select(*SOURCE_COLUMNS)


def append_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create an empty raw order table, append the rows, run the load again.

    Appends are by position, so the second load doubles every row.  Each run
    uses its own table name and folder.
    """
    source = _orders(spark, base_dir)
    create_schema(spark, "bronze", "Raw landed tables")
    name = f"bronze.orders_{uuid.uuid4().hex[:8]}"
    create_table(spark, name, source.schema, new_run_dir(spark, "bronze-orders"), comment="Raw order versions")
    append_into(source, name)
    append_into(source, name)
    return spark.table(name)


def transform_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.upper(_orders(spark, base_dir), "status")


def transform_derived(spark: SparkSession, base_dir: str) -> DataFrame:
    """order_date = UTC date of the order time text read as an ISO instant."""
    return T.derived(_orders(spark, base_dir), "order_date", f"to_date({iso_timestamp_sql('order_timestamp')})")


def transform_audit_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.add_audit_columns(_orders(spark, base_dir), run_clock())


def row_hash_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw order row with the hash of all its columns."""
    return with_row_hash(_orders(spark, base_dir))


# Cleanup job and rule variants ---------------------------------------------------------

def _run(spark: SparkSession, base_dir: str, spec=None, job: str = "orders", curate: bool = False) -> SilverJob:
    spec = spec or table_spec("orders")
    return run_batch(spark, spec, _orders(spark, base_dir), new_run_dir(spark, job), curate=curate)


def orders_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir, curate=True).current()


def orders_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).staging()


def orders_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).quarantine()


def orders_rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).metrics()


def _with_rules(*rules: Rule):
    return dataclasses.replace(table_spec("orders"), rules=tuple(rules))


def expect_warn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the warn rule on status: every row stays, violations are counted."""
    spec = _with_rules(Rule("valid_status", "status IS NOT NULL", Action.WARN))
    return _run(spark, base_dir, spec, "orders-warn").staging()


def expect_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the drop rule on amount: rows without a positive amount are removed."""
    spec = _with_rules(Rule("positive_amount", "amount > 0", Action.DROP))
    return _run(spark, base_dir, spec, "orders-drop").staging()


def expect_fail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order rules plus a fail rule no row breaks: output is the staging table."""
    spec = table_spec("orders")
    spec = dataclasses.replace(spec, rules=spec.rules + (Rule("has_load_time", "loaded_at IS NOT NULL", Action.FAIL),))
    return _run(spark, base_dir, spec, "orders-fail").staging()


# Diagnostics ----------------------------------------------------------------------

def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions that landed after a newer version of the same order had landed.

    A running maximum over the order's earlier arrivals (equal arrival times
    excluded), computed per arrival day plus a running max of earlier days.
    """
    rows = _orders(spark, base_dir).select(
        "order_id", parse_iso_timestamp("order_timestamp").alias("order_timestamp"), "loaded_at"
    )
    rows = rows.filter(F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull())
    rows = max_over_earlier(rows, ["order_id"], "loaded_at", "order_timestamp", "newer_seen")
    return rows.filter(F.col("newer_seen") > F.col("order_timestamp")).select(
        "order_id", "order_timestamp", "loaded_at", "newer_seen"
    )


def exact_repeated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rows delivered more than once, with their number of copies."""
    df = _orders(spark, base_dir)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2)


def _staged_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(_orders(spark, base_dir), table_spec("orders"), run_clock())


def orders_partition_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose current version is on another order date than the first one."""
    staged = _staged_orders(spark, base_dir).filter(F.col("order_timestamp").isNotNull())
    per_order = staged.groupBy("order_id").agg(
        F.min_by("order_date", "order_timestamp").alias("first_date"),
        F.max_by("order_date", "order_timestamp").alias("latest_date"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_order.filter(F.col("first_date") != F.col("latest_date"))


def orders_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = _staged_orders(spark, base_dir)
    history = history_ranges(staged, ["order_id"], "order_timestamp", hash_order(ORDER_HASH_COLUMNS))
    return history.select(
        "order_id", "customer_id", "amount", "status", "order_date", "valid_from", "valid_to", "is_current"
    )


# Incremental states -------------------------------------------------------------------

def cdc_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows of the curated orders between the mid-2024 state and now.

    Each state is a table of its own, so the earlier one stays readable.
    """
    spec, source, root = table_spec("orders"), _orders(spark, base_dir), new_run_dir(spark, "orders-feed")
    before = run_batch(spark, spec, source.filter(loaded_before("loaded_at", EARLIER_STATE_CUTOFF)), f"{root}/before")
    after = run_batch(spark, spec, source, f"{root}/after")
    return change_rows(before.current(), after.current(), spec.primary_keys, after.compare_columns)


def cdc_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert monthly batches of order versions newest month first.

    The table equals the one-batch answer because ranking is order-independent.
    """
    spec = table_spec("orders")
    staged = stage(_orders(spark, base_dir), spec, run_clock())
    root = new_run_dir(spark, "orders-out-of-order")
    # staged once, in a folder for each month, so a batch reads only its own rows
    staged.withColumn("load_month", F.to_date(F.date_trunc("month", "loaded_at"))).write.partitionBy("load_month").parquet(f"{root}/staged")
    months = sorted((x for x in list_children(spark, f"{root}/staged") if x.startswith("load_month=")), reverse=True)
    current = KeyedTable(spark, root, staged.schema, spec.primary_keys, lambda: curated_order(spec, staged.columns), spec.partition_by)
    for batch_id, month in enumerate(months):
        current.upsert(spark.read.schema(staged.schema).parquet(f"{root}/staged/{month}"), batch_id)
    return current.current()


# Reference SQL (DuckDB dialect) ----------------------------------------------------
# Each statement states what the job of the same name returns, over views named
# like the raw tables.  Jobs whose output carries the run's clock leave out
# ``_ingested_at``.

_O = "bronze_orders"
_ORDER_TS = R.iso_utc("order_timestamp")
_TRANSFORMED = f"""
SELECT order_id, customer_id, {R.decimal('amount')} AS amount, upper(status) AS status,
       {_ORDER_TS} AS order_timestamp, loaded_at, {R.utc_date(_ORDER_TS)} AS order_date,
       'bronze' AS _source_layer
FROM {_O}"""
_STAGED_KEPT = f"SELECT * FROM ({_TRANSFORMED}) s WHERE order_id IS NOT NULL AND coalesce(amount > 0, false)"
_BUSINESS_HASH = R.hash_of(list(ORDER_HASH_COLUMNS), instants=["order_timestamp"])
_VALUES = R.value_order(ORDER_HASH_COLUMNS)

TABLE_SCAN_SQL = f"SELECT order_id, customer_id, amount, status, order_timestamp FROM {_O}"
APPEND_ROWS_SQL = f"SELECT * FROM {_O} UNION ALL SELECT * FROM {_O}"
TRANSFORM_UPPER_SQL = (
    f"SELECT order_id, customer_id, amount, upper(status) AS status, order_timestamp, loaded_at FROM {_O}"
)
TRANSFORM_DERIVED_SQL = f"SELECT *, {R.utc_date(_ORDER_TS)} AS order_date FROM {_O}"
TRANSFORM_AUDIT_COLUMNS_SQL = f"SELECT *, 'bronze' AS _source_layer FROM {_O}"
ROW_HASH_SQL = f"""
SELECT *, {R.hash_of(['order_id', 'customer_id', 'amount', 'status', 'order_timestamp', 'loaded_at'],
                     instants=['loaded_at'])} AS _dedup_row_hash
FROM {_O}"""
ORDERS_STAGED_SQL = _STAGED_KEPT
EXPECT_WARN_SQL = _TRANSFORMED
EXPECT_DROP_SQL = f"SELECT * FROM ({_TRANSFORMED}) s WHERE coalesce(amount > 0, false)"
EXPECT_FAIL_SQL = _STAGED_KEPT
ORDERS_QUARANTINE_SQL = f"""
SELECT order_id, customer_id, amount, status, order_timestamp, loaded_at, order_date,
       list_filter([CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
                    CASE WHEN NOT coalesce(amount > 0, false) THEN 'positive_amount' END,
                    CASE WHEN status IS NULL THEN 'valid_status' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM ({_TRANSFORMED}) s WHERE order_id IS NULL OR NOT coalesce(amount > 0, false)"""
ORDERS_RULE_METRICS_SQL = f"""
SELECT rule, action, CAST(count(*) - sum(f) AS BIGINT) AS passed, CAST(sum(f) AS BIGINT) AS failed FROM (
  SELECT 'valid_order_id' AS rule, 'drop' AS action, CAST(order_id IS NULL AS INT) AS f FROM ({_TRANSFORMED}) a
  UNION ALL SELECT 'positive_amount', 'drop', CAST(NOT coalesce(amount > 0, false) AS INT) FROM ({_TRANSFORMED}) b
  UNION ALL SELECT 'valid_status', 'warn', CAST(status IS NULL AS INT) FROM ({_TRANSFORMED}) c
) m GROUP BY rule, action"""


def orders_silver_sql(where: str = "TRUE") -> str:
    """Curated orders (without the run clock) over rows matching ``where``."""
    return f"""
SELECT order_id, customer_id, amount, status, order_timestamp, loaded_at, order_date, _source_layer FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY order_timestamp DESC NULLS LAST, {_BUSINESS_HASH}, loaded_at,
                                        {_VALUES}) AS n
  FROM ({_STAGED_KEPT} AND {where}) k) r WHERE n = 1"""


ORDERS_TO_SILVER_SQL = orders_silver_sql()
CDC_OUT_OF_ORDER_SQL = ORDERS_TO_SILVER_SQL
LATE_ARRIVALS_SQL = f"""
WITH c AS (SELECT order_id, {_ORDER_TS} AS order_timestamp, loaded_at FROM {_O}
           WHERE order_id IS NOT NULL AND {_ORDER_TS} IS NOT NULL),
     s AS (SELECT c.*, (SELECT max(e.order_timestamp) FROM c e
                        WHERE e.order_id = c.order_id AND e.loaded_at < c.loaded_at) AS newer_seen FROM c)
SELECT * FROM s WHERE newer_seen > order_timestamp"""
EXACT_REPEATED_ROWS_SQL = f"""
SELECT order_id, customer_id, amount, status, order_timestamp, loaded_at, count(*) AS copies
FROM {_O} GROUP BY ALL HAVING count(*) >= 2"""
ORDERS_PARTITION_MOVES_SQL = f"""
SELECT * FROM (
  SELECT order_id, arg_min(order_date, order_timestamp) AS first_date,
         arg_max(order_date, order_timestamp) AS latest_date, count(*) AS versions
  FROM ({_STAGED_KEPT}) k WHERE order_timestamp IS NOT NULL GROUP BY order_id) g
WHERE first_date <> latest_date"""
ORDERS_HISTORY_SCD2_SQL = f"""
SELECT order_id, customer_id, amount, status, order_date, order_timestamp AS valid_from,
       lead(order_timestamp) OVER (PARTITION BY order_id ORDER BY order_timestamp) AS valid_to,
       lead(order_timestamp) OVER (PARTITION BY order_id ORDER BY order_timestamp) IS NULL AS is_current
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_timestamp ORDER BY {_BUSINESS_HASH}, {_VALUES}) AS n
  FROM ({_STAGED_KEPT}) k WHERE order_timestamp IS NOT NULL) r WHERE n = 1"""
_CHANGE_COLUMNS = ("customer_id", "amount", "status", "order_timestamp", "order_date")
_DIFFERS = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _CHANGE_COLUMNS)
CDC_CHANGE_FEED_SQL = f"""
WITH a AS ({orders_silver_sql("loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}),
     b AS ({ORDERS_TO_SILVER_SQL})
SELECT b.order_id, {', '.join('b.' + c for c in _CHANGE_COLUMNS)}, 'insert' AS _change_type
FROM b LEFT JOIN a ON a.order_id = b.order_id WHERE a.order_id IS NULL
UNION ALL
SELECT a.order_id, {', '.join('a.' + c for c in _CHANGE_COLUMNS)}, 'update_preimage'
FROM a JOIN b ON a.order_id = b.order_id WHERE {_DIFFERS}
UNION ALL
SELECT b.order_id, {', '.join('b.' + c for c in _CHANGE_COLUMNS)}, 'update_postimage'
FROM a JOIN b ON a.order_id = b.order_id WHERE {_DIFFERS}
UNION ALL
SELECT a.order_id, {', '.join('a.' + c for c in _CHANGE_COLUMNS)}, 'delete'
FROM a LEFT JOIN b ON a.order_id = b.order_id WHERE b.order_id IS NULL"""
