"""The raw-to-curated cleanup job for one configured table.

For each batch of raw rows (the whole table in a batch run, one micro-batch in
a streaming run) :meth:`SilverJob.process_batch`:

1. transforms the rows and checks fail rules, raising before any write;
2. appends the unchanged raw copy (``raw/batch_id=n``);
3. re-reads that copy once and writes every transformed row with the names of
   the rules it broke, split into ``_outcome=kept`` (the staging table) and
   ``_outcome=quarantined`` (the quarantine table).  Rule counts are observed
   during this same write, so staging, quarantine and metrics cost one pass;
4. writes the batch's rule metrics (``metrics/batch_id=n``);
5. upserts the kept rows into the curated table, partitioned by the configured
   columns: the best row per key over the stored and the kept rows stays.  A key
   that moves partition leaves its old one.  The change rows are written first;
6. logs the batch's row counts and bytes written.

Every write is addressed by batch id and overwrites on replay, so a batch
delivered twice leaves each output as if delivered once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.hashing import row_hash, value_order
from lakesmith.operators.dedup import top_one
from lakesmith.operators.quality import (
    FAILED_RULES,
    METRICS_SCHEMA,
    check_fail_rules,
    failed_rules,
    kept_condition,
    observe_rules,
    observed_metrics,
)
from lakesmith.operators.transforms import INGESTED_AT, SOURCE_LAYER, apply_steps
from lakesmith.session import bytes_under, run_clock, write_text
from lakesmith.sources.tables import literal_rows
from lakesmith.spec import JobSpec, TableSpec
from lakesmith.streaming.store import BATCH_COLUMN, KeyedTable, next_batch_id, read_batches, write_batch

OUTCOME = "_outcome"
KEPT = "kept"
QUARANTINED = "quarantined"

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
        T.StructField("bytes_written", T.LongType()),
    ]
)


def transform(raw: DataFrame, spec: TableSpec, clock: _dt.datetime | None = None) -> DataFrame:
    """The table's column steps followed by the audit columns."""
    return apply_steps(raw, spec.steps, ingested_at=clock)


def hash_columns(spec: TableSpec, staged_columns: Sequence[str]) -> list[str]:
    if spec.hash_columns:
        return list(spec.hash_columns)
    skip = {INGESTED_AT, SOURCE_LAYER, spec.arrival_column}
    return [c for c in staged_columns if c not in skip]


def curated_order(spec: TableSpec, staged_columns: Sequence[str]) -> list[Column]:
    """Highest sequence (NULL lowest), smallest business-row hash, earliest arrival, then values."""
    hashed = hash_columns(spec, staged_columns)
    orders = [F.col(spec.sequence_by).desc_nulls_last(), row_hash(hashed).asc()]
    if spec.arrival_column:
        orders.append(F.col(spec.arrival_column).asc_nulls_last())
    return orders + value_order(hashed)


def stage(raw: DataFrame, spec: TableSpec, clock: _dt.datetime | None = None) -> DataFrame:
    """Transformed rows that pass the drop rules (lazy, no writes)."""
    return transform(raw, spec, clock).filter(kept_condition(spec.rules))


def curate(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Best staged row per key (lazy, one shuffle on the key)."""
    return top_one(staged, spec.primary_keys, curated_order(spec, staged.columns))


@dataclass
class BatchReport:
    batch_id: int
    rows_in: int
    rows_kept: int
    bytes_written: int


class SilverJob:
    """Outputs of one table's cleanup job under ``root``.

    ``keep`` may be set to a function that leaves out staged rows which must not be curated.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        root: str,
        raw_schema: T.StructType,
        clock: _dt.datetime | None = None,
        record_changes: bool = False,
        curate: bool = True,
    ):
        self.spark = spark
        self.curate = curate
        self.spec = spec
        self.root = root.rstrip("/")
        self.raw_schema = raw_schema
        self.clock = clock or run_clock()
        # Schemas follow from the steps applied to an empty relation.
        empty = spark.createDataFrame([], raw_schema)
        staged = transform(empty, spec, self.clock)
        self.staged_schema = T.StructType([f for f in staged.schema.fields])
        self.checked_schema = T.StructType(
            list(self.staged_schema.fields)
            + [T.StructField(FAILED_RULES, T.ArrayType(T.StringType())), T.StructField(OUTCOME, T.StringType())]
        )
        self.keep = lambda rows: rows
        self.compare_columns = [c for c in self.staged_schema.fieldNames()
                                if c not in set(spec.primary_keys) | {INGESTED_AT, SOURCE_LAYER, spec.arrival_column}]
        self.curated = KeyedTable(
            spark, f"{self.root}/curated", self.staged_schema, spec.primary_keys,
            lambda: curated_order(spec, self.staged_schema.names), spec.partition_by, self.compare_columns, record_changes,
        )

    # Folder layout -----------------------------------------------------------
    @property
    def raw_dir(self) -> str:
        return f"{self.root}/raw"

    @property
    def checked_dir(self) -> str:
        return f"{self.root}/checked"

    @property
    def metrics_dir(self) -> str:
        return f"{self.root}/metrics"

    @property
    def log_dir(self) -> str:
        return f"{self.root}/batches"

    # Work --------------------------------------------------------------------
    def process_batch(self, raw_batch: DataFrame, batch_id: int) -> BatchReport:
        spec = self.spec
        raw_batch = raw_batch.select(*self.raw_schema.fieldNames())
        check_fail_rules(transform(raw_batch, spec, self.clock), spec.rules)

        raw_path = write_batch(raw_batch, self.raw_dir, batch_id)
        raw_copy = self.spark.read.schema(self.raw_schema).parquet(raw_path)
        checked = transform(raw_copy, spec, self.clock).withColumns(
            {
                FAILED_RULES: failed_rules(spec.rules),
                OUTCOME: F.when(kept_condition(spec.rules), F.lit(KEPT)).otherwise(F.lit(QUARANTINED)),
            }
        )
        checked, obs = observe_rules(
            checked, spec.rules, f"rules_{spec.table_name}_{batch_id}", [F.count_if(F.col(OUTCOME) == KEPT).alias("__kept")]
        )
        checked_path = write_batch(checked, self.checked_dir, batch_id, partition_by=[OUTCOME], cluster=False)
        metrics = observed_metrics(self.spark, spec.rules, obs)
        write_batch(metrics.coalesce(1), self.metrics_dir, batch_id)

        kept = (
            self.spark.read.schema(self.checked_schema)
            .option("basePath", checked_path)
            .parquet(checked_path)
            .filter(F.col(OUTCOME) == KEPT)
            .select(*self.staged_schema.fieldNames())
        )
        written = bytes_under(self.spark, raw_path) + bytes_under(self.spark, checked_path)
        if self.curate:
            written += sum(bytes_under(self.spark, f"{self.curated.table.path}/{x}") for x in self.curated.upsert(self.keep(kept), batch_id))

        observed = obs.get
        report = BatchReport(int(batch_id), int(observed.get("__rows") or 0), int(observed.get("__kept") or 0), int(written))
        log = literal_rows(self.spark, [(report.rows_in, report.rows_kept, report.bytes_written)], BATCH_LOG_SCHEMA)
        write_batch(log.coalesce(1), self.log_dir, batch_id)
        return report

    # Readers -----------------------------------------------------------------
    def raw_copy(self, with_batch_id: bool = False) -> DataFrame:
        return read_batches(self.spark, self.raw_dir, self.raw_schema, with_batch_id)

    def _checked(self, with_batch_id: bool = False) -> DataFrame:
        return read_batches(self.spark, self.checked_dir, self.checked_schema, with_batch_id)

    def staging(self, with_batch_id: bool = False) -> DataFrame:
        cols = self.staged_schema.fieldNames() + ([BATCH_COLUMN] if with_batch_id else [])
        return self._checked(with_batch_id).filter(F.col(OUTCOME) == KEPT).select(*cols)

    def quarantine(self) -> DataFrame:
        audit = {INGESTED_AT, SOURCE_LAYER}
        cols = [c for c in self.staged_schema.fieldNames() if c not in audit] + [FAILED_RULES]
        return self._checked().filter(F.col(OUTCOME) == QUARANTINED).select(*cols)

    def metrics(self, per_batch: bool = False) -> DataFrame:
        m = read_batches(self.spark, self.metrics_dir, METRICS_SCHEMA, with_batch_id=True)
        if per_batch:
            return m
        return m.groupBy("rule", "action").agg(
            F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed")
        )

    def current(self) -> DataFrame:
        return self.curated.current()

    def changes(self) -> DataFrame:
        return self.curated.changes()

    def batch_log(self) -> DataFrame:
        return read_batches(self.spark, self.log_dir, BATCH_LOG_SCHEMA, with_batch_id=True)


def run_batch(
    spark: SparkSession,
    spec: TableSpec,
    raw: DataFrame,
    root: str,
    clock: _dt.datetime | None = None,
    curate: bool = True,
) -> SilverJob:
    """Run the job over ``raw`` as the next batch under ``root`` and return its outputs.

    ``curate=False`` stops after staging, quarantine and metrics.
    """
    job = SilverJob(spark, spec, f"{root.rstrip('/')}/{spec.table_name}", raw.schema, clock, curate=curate)
    number = next_batch_id(spark, job.root)
    write_text(spark, f"{job.root}/_batches/{number}", "")
    job.process_batch(raw, number)
    return job


def run_configured(
    spark: SparkSession,
    job_spec: JobSpec,
    sources: Mapping[str, DataFrame],
    root: str,
    clock: _dt.datetime | None = None,
    curate: bool = True,
) -> dict[str, SilverJob]:
    """Run every configured table; ``sources`` maps source table names to raw rows."""
    clock = clock or run_clock()
    missing = [t.source_table for t in job_spec.tables if t.source_table not in sources]
    if missing:
        raise ValueError(f"no raw rows given for {missing}")
    return {t.table_name: run_batch(spark, t, sources[t.source_table], root, clock, curate) for t in job_spec.tables}
