"""Profiles of the raw tables: row counts, key counts, bad values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import reference_sql as R
from lakesmith.functions.parse import parse_decimal
from lakesmith.operators.profile import approx_distinct_keys, count_where, distinct_by_period, distinct_keys, monthly_summaries, row_count
from lakesmith.plans.common import FIRST_RUN_CUTOFF, loaded_before, raw
from lakesmith.session import new_run_dir
from lakesmith.streaming.store import PartitionedTable

# The raw tables and the key of each.
RAW_TABLE_KEYS = {
    "bronze_customers": ("cust_id",),
    "bronze_orders": ("order_id",),
    "order_line_versions": ("order_id", "line_item_id"),
    "profile_updates": ("customer_id",),
    "customer_change_feed": ("customer_id",),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([row_count(raw(spark, base_dir, t), t) for t in RAW_TABLE_KEYS])


def profile_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([distinct_keys(raw(spark, base_dir, t), t, k) for t, k in RAW_TABLE_KEYS.items()])


def profile_approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([approx_distinct_keys(raw(spark, base_dir, t), t, k) for t, k in RAW_TABLE_KEYS.items()])


def distinct_keys_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different orders and customers of every span of load months, from stored monthly summaries.

    Two runs store the summaries; the second adds the months from 2024 on and leaves the
    others' files alone.
    """
    rows, keys = raw(spark, base_dir, "bronze_orders"), ["order_id", "customer_id"]
    first = loaded_before("loaded_at", FIRST_RUN_CUTOFF)
    stored = PartitionedTable(spark, new_run_dir(spark, "monthly-keys"), monthly_summaries(rows, "loaded_at", keys).schema, ["month"], ["month"])
    for arrived in (rows.filter(first), rows.filter(~first)):
        stored.overwrite(monthly_summaries(arrived, "loaded_at", keys))
    return distinct_by_period(stored.read(), keys).withColumnsRenamed({"order_id": "approx_orders", "customer_id": "approx_customers"})


def bad_amount():
    """A missing amount, or one that reads as a number that is not positive."""
    return F.col("amount").isNull() | (parse_decimal("amount") <= 0)


def profile_conditional_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = raw(spark, base_dir, "bronze_orders")
    return orders.agg(
        count_where(F.col("order_id").isNull()).alias("null_keys"),
        count_where(bad_amount()).alias("bad_amounts"),
    )


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per raw source table with its counts; inapplicable counts are NULL."""
    customers = raw(spark, base_dir, "bronze_customers").agg(
        F.lit("customers").alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("cust_id").alias("distinct_ids"),
        count_where(F.col("cust_id").isNull()).alias("null_keys"),
        count_where(F.col("email").isNull()).alias("null_emails"),
        F.lit(None).cast("bigint").alias("bad_amounts"),
    )
    orders = raw(spark, base_dir, "bronze_orders").agg(
        F.lit("orders").alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("order_id").alias("distinct_ids"),
        count_where(F.col("order_id").isNull()).alias("null_keys"),
        F.lit(None).cast("bigint").alias("null_emails"),
        count_where(bad_amount()).alias("bad_amounts"),
    )
    return customers.unionByName(orders)


# Reference SQL (DuckDB dialect) ----------------------------------------------------

_BAD_AMOUNT = f"amount IS NULL OR {R.decimal('amount')} <= 0"
PROFILE_ROW_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows FROM {t}" for t in RAW_TABLE_KEYS
)
PROFILE_DISTINCT_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS distinct_keys FROM "
    f"(SELECT DISTINCT {', '.join(k)} FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)}) d"
    for t, k in RAW_TABLE_KEYS.items()
)
PROFILE_CONDITIONAL_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amounts
FROM bronze_orders"""
PROFILE_TABLE_SQL = f"""
SELECT 'customers' AS table_name, count(*) AS total_rows, count(DISTINCT cust_id) AS distinct_ids,
       count(*) FILTER (WHERE cust_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE email IS NULL) AS null_emails, CAST(NULL AS BIGINT) AS bad_amounts
FROM bronze_customers
UNION ALL
SELECT 'orders', count(*), count(DISTINCT order_id), count(*) FILTER (WHERE order_id IS NULL),
       CAST(NULL AS BIGINT), count(*) FILTER (WHERE {_BAD_AMOUNT})
FROM bronze_orders"""
DISTINCT_KEYS_BY_PERIOD_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS month FROM bronze_orders)
SELECT a.month AS first_month, b.month AS last_month, count(*) AS row_count,
       count(DISTINCT order_id) AS exact_orders, count(DISTINCT customer_id) AS exact_customers
FROM m a JOIN m b ON a.month <= b.month
JOIN bronze_orders o ON CAST(date_trunc('month', timezone('UTC', o.loaded_at)) AS DATE) BETWEEN a.month AND b.month
GROUP BY a.month, b.month"""
