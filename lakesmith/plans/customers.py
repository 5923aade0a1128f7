"""Customer jobs over the raw customer versions table (``bronze_customers``).

Column steps, deduplication variants, the listing of versions, and the
customer cleanup job with its staging, quarantine, metrics, curated table,
partitioned catalog table, history and change detection.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import reference_sql as R
from lakesmith.functions.hashing import hash_order, row_hash
from lakesmith.operators import transforms as T
from lakesmith.operators.changes import detect_changes, history_ranges, rows_in_changed_buckets
from lakesmith.operators.dedup import best_rows
from lakesmith.operators.profile import sorted_with_position
from lakesmith.plans.common import EARLIER_STATE_CUTOFF, loaded_before, raw, table_spec
from lakesmith.plans.silver import SilverJob, run_batch, stage
from lakesmith.session import new_run_dir, run_clock
from lakesmith.sources.tables import create_schema

SOURCE = "bronze_customers"
CUSTOMER_HASH_COLUMNS = ("customer_id", "email", "age", "country", "updated_at")


def _customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw(spark, base_dir, SOURCE)


# Column steps -------------------------------------------------------------------

def transform_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """cust_id renamed customer_id in place."""
    return T.rename(_customers(spark, base_dir), "cust_id", "customer_id")


def transform_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """age read as a 32-bit integer in place, malformed text as NULL."""
    return T.cast(_customers(spark, base_dir), "age", "integer", mode="lenient")


def transform_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.lower(_customers(spark, base_dir), "email")


def transform_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.trim(_customers(spark, base_dir), "email")


def transform_replace_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.replace_null(_customers(spark, base_dir), "country", "UNKNOWN")


def transform_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configured customer steps in order, then the audit columns."""
    return T.apply_steps(_customers(spark, base_dir), table_spec("customers").steps, ingested_at=run_clock())


# Deduplication of raw versions ----------------------------------------------------

def _dedup_raw(spark: SparkSession, base_dir: str, order: Column) -> DataFrame:
    return best_rows(_customers(spark, base_dir), ["cust_id"], [order])


def dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest raw version per cust_id; an undated version loses."""
    return _dedup_raw(spark, base_dir, F.col("updated_at").desc_nulls_last())


def dedup_earliest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oldest dated raw version per cust_id; an undated version still loses."""
    return _dedup_raw(spark, base_dir, F.col("updated_at").asc_nulls_last())


def dedup_null_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version per cust_id where an undated version counts as the newest."""
    return _dedup_raw(spark, base_dir, F.col("updated_at").desc_nulls_first())


def sorted_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw version ordered by key then time, with its 1-based position."""
    df = _customers(spark, base_dir).select("cust_id", "email", "age", "country", "updated_at")
    order = [F.col("cust_id").asc_nulls_first(), F.col("updated_at").asc_nulls_first()]
    return sorted_with_position(df, order, ["cust_id", "updated_at"])


# Cleanup job ----------------------------------------------------------------------

def run_customer_job(spark: SparkSession, base_dir: str, curate: bool = True) -> SilverJob:
    """Run the whole customer cleanup job once over the raw table."""
    return run_batch(spark, table_spec("customers"), _customers(spark, base_dir), new_run_dir(spark, "customers"), curate=curate)


def customers_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_customer_job(spark, base_dir).current()


def customers_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_customer_job(spark, base_dir, curate=False).staging()


def customers_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_customer_job(spark, base_dir, curate=False).quarantine()


def customers_rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_customer_job(spark, base_dir, curate=False).metrics()


def partitioned_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated customers published as a catalog table partitioned by country, read back by name."""
    job = run_customer_job(spark, base_dir)
    create_schema(spark, "silver", "Curated tables")
    name = f"silver.customers_{uuid.uuid4().hex[:8]}"
    job.curated.table.publish(name, job.spec.comment, job.spec.properties)
    return spark.table(name).select(*job.staged_schema.fieldNames())


def _staged_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(_customers(spark, base_dir), table_spec("customers"), run_clock())


def cdc_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged customer version with its validity range (type 2 history)."""
    staged = _staged_customers(spark, base_dir)
    history = history_ranges(staged, ["customer_id"], "updated_at", hash_order(CUSTOMER_HASH_COLUMNS))
    return history.select("customer_id", "email", "age", "country", "valid_from", "valid_to", "is_current")


def _two_states(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The curated customers as of mid-2024 and now, each a table of its own, with a hash of the business columns."""
    spec, source, root = table_spec("customers"), _customers(spark, base_dir), new_run_dir(spark, "customers-changes")
    before = run_batch(spark, spec, source.filter(loaded_before("loaded_at", EARLIER_STATE_CUTOFF)), f"{root}/before")
    after = run_batch(spark, spec, source, f"{root}/after")
    return tuple(job.current().withColumn("__h", row_hash(CUSTOMER_HASH_COLUMNS)) for job in (before, after))


def detect_row_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated rows new or changed between the state of mid-2024 and now."""
    old, new = _two_states(spark, base_dir)
    changed = detect_changes(new, old, ["customer_id"], "__h")
    return changed.select("customer_id", "email", "age", "country", "updated_at", "change")


def changed_rows_by_checksum(spark: SparkSession, base_dir: str) -> DataFrame:
    """As `detect_row_changes`, but rows are joined only where checksums of key buckets differ."""
    old, new = _two_states(spark, base_dir)
    new, old = rows_in_changed_buckets(new, old, ["customer_id"], ["email", "age", "country", "updated_at"])
    changed = detect_changes(new, old, ["customer_id"], "__h")
    return changed.select("customer_id", "email", "age", "country", "updated_at", "change")


# Reference SQL (DuckDB dialect) ----------------------------------------------------
# Each statement states what the job of the same name returns, over views named
# like the raw tables.  Jobs whose output carries the run's clock leave out
# ``_ingested_at``.

_C = "bronze_customers"
_RAW_HASH = R.hash_of(["cust_id", "email", "age", "country", "updated_at", "loaded_at"],
                      instants=["updated_at", "loaded_at"])
_STAGED = f"""
SELECT cust_id AS customer_id, trim(email, ' ') AS email, {R.integer('age')} AS age,
       coalesce(upper(country), 'UNKNOWN') AS country, updated_at, loaded_at
FROM {_C}"""
_STAGED_KEPT = f"SELECT * FROM ({_STAGED}) s WHERE customer_id IS NOT NULL AND email IS NOT NULL"
_BUSINESS_HASH = R.hash_of(list(CUSTOMER_HASH_COLUMNS), instants=["updated_at"])
_VALUES = R.value_order(CUSTOMER_HASH_COLUMNS)
_RAW_VALUES = R.value_order(["cust_id", "email", "age", "country", "updated_at", "loaded_at"])


def _dedup_raw_sql(order: str) -> str:
    return f"""
SELECT cust_id, email, age, country, updated_at, loaded_at, h AS _dedup_row_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY {order}, h, {_RAW_VALUES}) AS n
  FROM (SELECT *, {_RAW_HASH} AS h FROM {_C}) t) r WHERE n = 1"""


RAW_CUSTOMERS_SQL = f"SELECT * FROM {_C}"
TRANSFORM_RENAME_SQL = f"SELECT cust_id AS customer_id, email, age, country, updated_at, loaded_at FROM {_C}"
TRANSFORM_CAST_SQL = f"SELECT cust_id, email, {R.integer('age')} AS age, country, updated_at, loaded_at FROM {_C}"
TRANSFORM_LOWER_SQL = f"SELECT cust_id, lower(email) AS email, age, country, updated_at, loaded_at FROM {_C}"
TRANSFORM_TRIM_SQL = f"SELECT cust_id, trim(email, ' ') AS email, age, country, updated_at, loaded_at FROM {_C}"
TRANSFORM_REPLACE_NULL_SQL = (
    f"SELECT cust_id, email, age, coalesce(country, 'UNKNOWN') AS country, updated_at, loaded_at FROM {_C}"
)
DEDUP_LATEST_SQL = _dedup_raw_sql("updated_at DESC NULLS LAST")
DEDUP_EARLIEST_SQL = _dedup_raw_sql("updated_at ASC NULLS LAST")
DEDUP_NULL_ORDER_SQL = _dedup_raw_sql("updated_at DESC NULLS FIRST")
SORTED_VERSIONS_SQL = f"""
SELECT cust_id, email, age, country, updated_at,
       rank() OVER (ORDER BY cust_id ASC NULLS FIRST, updated_at ASC NULLS FIRST) AS position
FROM {_C}"""
CUSTOMERS_STAGED_SQL = _STAGED_KEPT
CUSTOMERS_QUARANTINE_SQL = f"""
SELECT customer_id, email, age, country, updated_at, loaded_at,
       list_filter([CASE WHEN customer_id IS NULL THEN 'valid_customer_id' END,
                    CASE WHEN email IS NULL THEN 'valid_email' END,
                    CASE WHEN NOT coalesce(age > 0 AND age < 150, false) THEN 'valid_age' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM ({_STAGED}) s WHERE customer_id IS NULL OR email IS NULL"""
CUSTOMERS_RULE_METRICS_SQL = f"""
SELECT rule, action, CAST(count(*) - sum(f) AS BIGINT) AS passed, CAST(sum(f) AS BIGINT) AS failed FROM (
  SELECT 'valid_customer_id' AS rule, 'drop' AS action, CAST(customer_id IS NULL AS INT) AS f FROM ({_STAGED}) a
  UNION ALL SELECT 'valid_email', 'drop', CAST(email IS NULL AS INT) FROM ({_STAGED}) b
  UNION ALL SELECT 'valid_age', 'warn', CAST(NOT coalesce(age > 0 AND age < 150, false) AS INT) FROM ({_STAGED}) c
) m GROUP BY rule, action"""


def customers_silver_sql(where: str = "TRUE") -> str:
    """Curated customers (without the run clock) over rows matching ``where``."""
    return f"""
SELECT customer_id, email, age, country, updated_at, loaded_at, 'bronze' AS _source_layer FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY updated_at DESC NULLS LAST, {_BUSINESS_HASH}, loaded_at,
                                        {_VALUES}) AS n
  FROM ({_STAGED_KEPT} AND {where}) k) r WHERE n = 1"""


CUSTOMERS_TO_SILVER_SQL = customers_silver_sql()
CDC_HISTORY_SCD2_SQL = f"""
SELECT customer_id, email, age, country, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY {_BUSINESS_HASH}, {_VALUES}) AS n
  FROM ({_STAGED_KEPT}) k WHERE updated_at IS NOT NULL) r WHERE n = 1"""
DETECT_ROW_CHANGES_SQL = f"""
WITH a AS ({customers_silver_sql("loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}),
     b AS ({CUSTOMERS_TO_SILVER_SQL})
SELECT b.customer_id, b.email, b.age, b.country, b.updated_at,
       CASE WHEN a.customer_id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM b LEFT JOIN a ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL
   OR {R.hash_of(['a.customer_id', 'a.email', 'a.age', 'a.country', 'a.updated_at'], instants=['a.updated_at'])}
   <> {R.hash_of(['b.customer_id', 'b.email', 'b.age', 'b.country', 'b.updated_at'], instants=['b.updated_at'])}"""
