"""Run the cleanup job for every table of a configuration.

Each configured table brings its own keys, sequence, partitions, column steps
and rules.  The results here span all tables: a per-table summary of what the
run wrote, the rule metrics of all tables, and one quarantine of all tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.plans import customers, orders
from lakesmith.plans.common import raw
from lakesmith.plans.silver import run_configured
from lakesmith.session import new_run_dir, run_clock
from lakesmith.spec import JobSpec, load_job


SUMMARY_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())]
    + [T.StructField(n, T.LongType()) for n in
       ("raw_rows", "staged_rows", "quarantined_rows", "curated_rows", "curated_partitions")]
)


def summarize(spark: SparkSession, jobs) -> DataFrame:
    """Rows in, kept, quarantined and curated per table, from the written outputs.

    Each figure is one aggregate over a written output; only the resulting
    counts reach the driver.
    """
    rows = []
    for name, job in jobs.items():
        log = job.batch_log().agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_kept").alias("kept")).first()
        parts = [F.col(p) for p in job.spec.partition_by]
        cur = job.current().agg(
            F.count(F.lit(1)).alias("n"),
            (F.count_distinct(*parts) if parts else F.lit(0)).alias("p"),
        ).first()
        rows_in, kept = int(log["rows_in"] or 0), int(log["kept"] or 0)
        rows.append((name, rows_in, kept, rows_in - kept, int(cur["n"]), int(cur["p"])))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def run_configuration(spark: SparkSession, base_dir: str, job_spec: JobSpec | None = None, curate: bool = True):
    job_spec = job_spec or load_job()
    sources = {t.source_table: raw(spark, base_dir, t.source_table) for t in job_spec.tables}
    return run_configured(spark, job_spec, sources, new_run_dir(spark, "configured"), run_clock(), curate)


def configured_tables_to_silver(spark: SparkSession, base_dir: str, curate: bool = True) -> DataFrame:
    return summarize(spark, run_configuration(spark, base_dir))


def expect_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passed and failed counts of every rule of every configured table, in one table."""
    frames = [job.metrics().select(F.lit(name).alias("table_name"), "rule", "action", "passed", "failed")
              for name, job in run_configuration(spark, base_dir, curate=False).items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def expect_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a drop rule rejected, across all configured tables.

    One row per rejected input row: the table, the row's key and the whole
    transformed row as JSON text, and the names of every rule it broke.
    """
    frames = []
    for name, job in run_configuration(spark, base_dir, curate=False).items():
        q = job.quarantine()
        values = [c for c in q.columns if c != "failed_rules"]
        frames.append(q.select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*job.spec.primary_keys), {"ignoreNullFields": "false"}).alias("record_key"),
            F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("record"),
            "failed_rules",
        ))
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_rows_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every raw row, per table and load month, counted in the written layers.

    Reading the result fails if the raw copy differs from the source in any row, or if a copied
    row is not in exactly one of staging and quarantine.
    """
    frames = []
    for name, job in run_configuration(spark, base_dir).items():
        source, columns = raw(spark, base_dir, job.spec.source_table), job.raw_schema.names
        layers = {"source": source, "raw": job.raw_copy(), "staged": job.staging(), "quarantined": job.quarantine(), "current": job.current()}
        month = F.to_date(F.date_trunc("month", F.col(job.spec.arrival_column))).alias("load_month")

        def counted(layer: str) -> DataFrame:
            digest = F.xxhash64(*columns).cast("decimal(38,0)") if layer in ("source", "raw") else F.lit(0).cast("decimal(38,0)")
            return layers[layer].groupBy(month).agg(F.count("*").alias("n"), F.sum(digest).alias("digest")).withColumn("layer", F.lit(layer))

        of = lambda layer, value: F.coalesce(F.sum(F.when(F.col("layer") == layer, F.col(value))), F.lit(0))
        counts = reduce(DataFrame.unionByName, map(counted, layers)).groupBy("load_month").agg(
            *(of(layer, "n").alias(layer) for layer in layers), (of("source", "digest") == of("raw", "digest")).alias("same"))
        whole = F.col("same") & (F.col("source") == F.col("raw")) & (F.col("raw") == F.col("staged") + F.col("quarantined"))
        frames.append(counts.select(
            F.lit(name).alias("table_name"), "load_month",
            F.when(whole, F.col("raw")).otherwise(F.raise_error(F.lit(f"rows of {name} are missing or doubled in a layer"))).alias("raw_rows"),
            F.col("quarantined").alias("quarantined_rows"), (F.col("staged") - F.col("current")).alias("superseded_rows"), F.col("current").alias("current_rows"),
        ))
    return reduce(DataFrame.unionByName, frames)


# Reference SQL (DuckDB dialect).
EXPECT_METRICS_SQL = (
    f"SELECT 'customers' AS table_name, * FROM ({customers.CUSTOMERS_RULE_METRICS_SQL}) c "
    f"UNION ALL SELECT 'orders', * FROM ({orders.ORDERS_RULE_METRICS_SQL}) o"
)


def _outcomes_sql(name: str, source: str, quarantine: str, silver: str) -> str:
    n = lambda layer: f"count(*) FILTER (WHERE layer = {layer})"
    return f"""SELECT '{name}' AS table_name, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS load_month,
       {n(1)} AS raw_rows, {n(2)} AS quarantined_rows, {n(1)} - {n(2)} - {n(3)} AS superseded_rows, {n(3)} AS current_rows
FROM (SELECT loaded_at, 1 AS layer FROM {source} UNION ALL SELECT loaded_at, 2 FROM ({quarantine}) q UNION ALL SELECT loaded_at, 3 FROM ({silver}) s) l GROUP BY 2"""


RAW_ROWS_BY_OUTCOME_SQL = " UNION ALL ".join([
    _outcomes_sql("customers", "bronze_customers", customers.CUSTOMERS_QUARANTINE_SQL, customers.CUSTOMERS_TO_SILVER_SQL),
    _outcomes_sql("orders", "bronze_orders", orders.ORDERS_QUARANTINE_SQL, orders.ORDERS_TO_SILVER_SQL),
])
