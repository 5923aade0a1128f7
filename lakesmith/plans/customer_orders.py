"""Reports over curated orders and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.operators.dedup import top_one
from lakesmith.operators.joins import as_of_join
from lakesmith.operators.quality import kept_condition
from lakesmith.plans import customers, orders
from lakesmith.plans.common import raw, table_spec
from lakesmith.plans.silver import curate, curated_order, stage, transform


def _current(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The rows of a curated table, without writing it."""
    spec = table_spec(table)
    return curate(stage(raw(spark, base_dir, spec.source_table), spec), spec)


def orders_with_customer_at_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each curated order with the customer's country and age as they were at the order's time."""
    current = _current(spark, base_dir, "orders").select("order_id", "customer_id", "amount", "status", "order_timestamp")
    history = customers.cdc_history_scd2(spark, base_dir)
    return as_of_join(current, history, ["customer_id"], "order_timestamp", "valid_from", ["country", "age", "valid_from"])


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per curated customer with the number, amount and first and last time of the orders.

    Orders are totalled per customer before the join, so a customer with very many orders
    is one row there.
    """
    totals = _current(spark, base_dir, "orders").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("amount"),
        F.min("order_timestamp").alias("first_order_at"), F.max("order_timestamp").alias("last_order_at"),
    )
    found = _current(spark, base_dir, "customers").select("customer_id", "country").join(totals, "customer_id", "left")
    return found.na.fill({"orders": 0, "amount": 0.0})


def orders_without_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated orders whose customer isn't curated, with the reason and, if it is a spelling, the likely customer.

    The reason is found once for each different customer of the orders, so a key that very
    many orders name wrongly costs one lookup.
    """
    spec, current = table_spec("customers"), _current(spark, base_dir, "orders")
    seen = transform(raw(spark, base_dir, spec.source_table), spec)
    keys = seen.dropna(subset="customer_id").groupBy("customer_id").agg(F.bool_or(kept_condition(spec.rules)).alias("curated"))
    spelling = F.upper(F.trim("customer_id"))
    curated = keys.filter("curated").groupBy(spelling.alias("spelling")).agg(F.min("customer_id").alias("likely"))
    named = current.select("customer_id").distinct().join(keys, "customer_id", "left").filter("curated IS NOT TRUE")
    reason = F.when(F.col("curated").isNotNull(), "rejected").when(F.col("likely").isNotNull(), "misspelt").otherwise("unknown")
    reasons = named.dropna(subset="customer_id").join(curated, spelling == F.col("spelling"), "left").select("customer_id", reason.alias("reason"), "likely")
    found = current.join(reasons, "customer_id", "left").filter("customer_id IS NULL OR reason IS NOT NULL")
    return found.select(
        "order_id", "customer_id", "amount", "order_timestamp", F.coalesce("reason", F.lit("missing")).alias("reason"),
        F.when(F.col("reason") == "misspelt", F.col("likely")).alias("likely_customer_id"),
    )


def monthly_orders_restated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amounts of each month, as known when it closed and as known now.

    A version is an order's best from the month it arrives until a better one does. It counts
    in its month's closing figures if the close falls in that span, and in today's if the span
    is open. All months therefore come from one pass over the best version of each order and
    month of arrival, which are found before the shuffle.
    """
    spec = table_spec("orders")
    staged = stage(raw(spark, base_dir, spec.source_table), spec).withColumn("arrived", F.date_trunc("month", "loaded_at"))
    monthly = top_one(staged, [*spec.primary_keys, "arrived"], curated_order(spec, staged.drop("arrived").columns))
    by_rank = Window.partitionBy(*spec.primary_keys).orderBy(*curated_order(spec, staged.drop("arrived").columns))
    by_arrival = Window.partitionBy(*spec.primary_keys).orderBy("arrived")
    ranked = monthly.withColumn("rank", F.row_number().over(by_rank))
    best = ranked.withColumn("least", F.min("rank").over(by_arrival)).filter("rank = least")
    spans = best.withColumn("replaced", F.lead("arrived").over(by_arrival)).withColumn("month", F.date_trunc("month", "order_timestamp"))
    at_close = (F.col("arrived") <= F.col("month")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("month")))
    now = F.col("replaced").isNull()
    known = spans.filter(F.col("month").isNotNull() & (at_close | now))
    amount = lambda when: F.coalesce(F.sum(F.when(when, F.col("amount"))), F.lit(0.0))
    return known.groupBy(F.to_date("month").alias("month")).agg(
        F.count_if(at_close).alias("orders_at_close"), amount(at_close).alias("amount_at_close"), F.count_if(now).alias("orders_now"), amount(now).alias("amount_now"),
    )


# Reference SQL (DuckDB dialect) ----------------------------------------------------

ORDERS_WITH_CUSTOMER_AT_ORDER_TIME_SQL = f"""
SELECT o.order_id, o.customer_id, o.amount, o.status, o.order_timestamp, h.country, h.age, h.valid_from
FROM ({orders.ORDERS_TO_SILVER_SQL}) o LEFT JOIN ({customers.CDC_HISTORY_SCD2_SQL}) h
  ON h.customer_id = o.customer_id AND h.valid_from <= o.order_timestamp
 AND (h.valid_to IS NULL OR o.order_timestamp < h.valid_to)"""
CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT c.customer_id, any_value(c.country) AS country, count(o.order_id) AS orders, coalesce(sum(o.amount), 0) AS amount,
       min(o.order_timestamp) AS first_order_at, max(o.order_timestamp) AS last_order_at
FROM ({customers.CUSTOMERS_TO_SILVER_SQL}) c LEFT JOIN ({orders.ORDERS_TO_SILVER_SQL}) o ON o.customer_id = c.customer_id
GROUP BY c.customer_id"""

ORDERS_WITHOUT_CUSTOMER_SQL = f"""
WITH curated AS (SELECT customer_id FROM ({customers.CUSTOMERS_TO_SILVER_SQL}) c),
spellings AS (SELECT upper(trim(customer_id)) AS spelling, min(customer_id) AS likely FROM curated GROUP BY 1),
found AS (
  SELECT o.order_id, o.customer_id, o.amount, o.order_timestamp, likely,
         CASE WHEN o.customer_id IS NULL THEN 'missing' WHEN o.customer_id IN (SELECT cust_id FROM bronze_customers WHERE cust_id IS NOT NULL) THEN 'rejected'
              WHEN likely IS NOT NULL THEN 'misspelt' ELSE 'unknown' END AS reason
  FROM ({orders.ORDERS_TO_SILVER_SQL}) o LEFT JOIN spellings ON spelling = upper(trim(o.customer_id))
  WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM curated))
SELECT order_id, customer_id, amount, order_timestamp, reason, CASE WHEN reason = 'misspelt' THEN likely END AS likely_customer_id FROM found"""


def monthly_orders_sql(months: list[str]) -> str:
    """One full run of the order cleanup for each of ``months`` (first days), and one over all rows."""
    month = "date_trunc('month', timezone('UTC', order_timestamp))"
    state = lambda where: f"SELECT CAST({month} AS DATE) AS month, amount FROM ({orders.orders_silver_sql(where)}) s"
    closed = " UNION ALL ".join(
        f"SELECT month, amount, 1 AS closing FROM ({state(f'''timezone('UTC', loaded_at) < DATE '{m}' + INTERVAL 1 MONTH''')}) c WHERE month = DATE '{m}'"
        for m in months
    )
    return f"""
SELECT month, count(*) FILTER (WHERE closing = 1) AS orders_at_close, coalesce(sum(amount) FILTER (WHERE closing = 1), 0) AS amount_at_close,
       count(*) FILTER (WHERE closing = 0) AS orders_now, coalesce(sum(amount) FILTER (WHERE closing = 0), 0) AS amount_now
FROM ({closed} UNION ALL SELECT month, amount, 0 FROM ({state('TRUE')}) n) b WHERE month IS NOT NULL GROUP BY month"""
