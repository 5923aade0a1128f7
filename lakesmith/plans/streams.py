"""Streaming versions of the jobs, each driven by a streaming source.

Each function takes a streaming DataFrame of raw rows (for example from
:func:`lakesmith.streaming.jobs.read_folder`), the folder for its outputs and
a checkpoint folder, runs everything that has arrived, and returns a handle on
its outputs.  Calling it again with the same folders resumes from the
checkpoint and handles only new rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.hashing import hash_order, row_hash
from lakesmith.plans import profiles
from lakesmith.plans.customers import CUSTOMER_HASH_COLUMNS
from lakesmith.plans.orders import ORDER_HASH_COLUMNS
from lakesmith.plans.silver import SilverJob, curated_order, hash_columns, stage
from lakesmith.spec import TableSpec
from lakesmith.streaming.jobs import copy_stream_to_table, ranked_state_stream, read_stream_table, silver_stream, upsert_stream
from lakesmith.streaming.store import HistoryTable, KeyedTable
from lakesmith.streaming.totals import RunningTotals

IS_DELETE = "__is_delete"


def cleanup_stream(
    spark: SparkSession,
    spec: TableSpec,
    source: DataFrame,
    root: str,
    checkpoint: str,
    clock: _dt.datetime | None = None,
    record_changes: bool = False,
    curate: bool = True,
) -> SilverJob:
    """The cleanup job of ``spec`` over a stream of raw rows, one micro-batch at a time."""
    job = SilverJob(spark, spec, root, source.schema, clock, record_changes=record_changes, curate=curate)
    silver_stream(source, job, checkpoint)
    return job


def published_stream(spark: SparkSession, spec: TableSpec, source: str, raw: str, staging: str, target: str, root: str, clock: _dt.datetime | None = None) -> None:
    """The cleanup job from the named table ``source`` to the curated table named ``target``.

    Each layer is a named table that the next one reads as a stream: ``raw`` gets every source
    row unchanged, ``staging`` every kept row, and ``target`` the best row of each key. A
    checkpoint for each step lies under ``root``, so a rerun takes in only new rows. The raw and
    staging tables must exist; ``target`` is created, and has all its partitions after each run.
    """
    copy_stream_to_table(read_stream_table(spark, source), raw, f"{root}/raw-checkpoint")
    copy_stream_to_table(stage(read_stream_table(spark, raw), spec, clock), staging, f"{root}/staging-checkpoint")
    staged = read_stream_table(spark, staging)
    curated = KeyedTable(spark, f"{root}/curated", staged.schema, spec.primary_keys, lambda: curated_order(spec, staged.columns), spec.partition_by)
    upsert_stream(staged, curated, f"{root}/curated-checkpoint")
    curated.table.publish(target, spec.comment, spec.properties)


def current_from_state(spec: TableSpec, source: DataFrame, root: str, checkpoint: str, clock: _dt.datetime | None = None) -> DataFrame:
    """The current rows of ``spec`` from a stream of raw rows, ranked in Spark's streaming state."""
    staged = stage(source, spec, clock)
    sequence, hashed = F.col(spec.sequence_by), hash_columns(spec, staged.columns)
    arrival = [F.col(spec.arrival_column)] if spec.arrival_column else []
    rank = F.struct(sequence.isNull(), -F.unix_micros(sequence), row_hash(hashed), *arrival, *[F.col(c).cast("string").alias(f"v{i}") for i, c in enumerate(hashed)])
    return ranked_state_stream(staged, spec.primary_keys, rank, root, checkpoint)


def order_totals_stream(spark: SparkSession, curated: KeyedTable, root: str, checkpoint: str) -> DataFrame:
    """Orders and amounts per order date and status, from the changes of the curated order table."""
    totals = RunningTotals(spark, root, curated.schema, ["order_date", "status"], "amount")
    upsert_stream(curated.change_stream(), totals, checkpoint)
    return totals.current().withColumnsRenamed({"rows": "orders", "total": "amount"})


# Current state with deletes --------------------------------------------------------

STATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField(IS_DELETE, T.BooleanType()),
    ]
)


def _state_order():
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col(IS_DELETE).desc(),
        *hash_order(profiles.PROFILE_HASH_COLUMNS),
    ]


def _profile_state(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, STATE_SCHEMA, ["customer_id"], _state_order)


def current_profiles(state: KeyedTable) -> DataFrame:
    """Live rows of a profile state table; retained deletes are hidden."""
    return state.current().filter(~F.col(IS_DELETE)).select("customer_id", "updated_at", "payload")


def change_feed_stream(spark: SparkSession, source: DataFrame, root: str, checkpoint: str) -> KeyedTable:
    """Apply change-feed rows to a current-state table; winning deletes stay as state."""

    def prepare(batch: DataFrame) -> DataFrame:
        rows = profiles.feed_changes(batch).withColumn(IS_DELETE, profiles.feed_is_delete())
        return rows.select(*STATE_SCHEMA.fieldNames())

    state = _profile_state(spark, root)
    upsert_stream(source, state, checkpoint, prepare)
    return state


def profile_updates_stream(spark: SparkSession, source: DataFrame, root: str, checkpoint: str) -> KeyedTable:
    """Apply soft-delete profile updates to a current-state table."""

    def prepare(batch: DataFrame) -> DataFrame:
        rows = batch.filter(F.col("customer_id").isNotNull()).withColumn(IS_DELETE, profiles.flag_is_delete())
        return rows.select(*STATE_SCHEMA.fieldNames())

    state = _profile_state(spark, root)
    upsert_stream(source, state, checkpoint, prepare)
    return state


# History ------------------------------------------------------------------------------

def version_history_stream(
    spark: SparkSession,
    spec: TableSpec,
    source: DataFrame,
    root: str,
    checkpoint: str,
    value_columns: Sequence[str],
    hash_columns: Sequence[str],
    clock: _dt.datetime | None = None,
) -> HistoryTable:
    """Type 2 history of the staged rows of ``spec`` from a stream of raw rows.

    A version is the key, ``value_columns`` and the sequence; rows sharing a
    key and sequence are resolved by the hash of ``hash_columns``.
    """
    empty = stage(spark.createDataFrame([], source.schema), spec, clock)
    version_cols = list(dict.fromkeys([*spec.primary_keys, *value_columns, spec.sequence_by]))
    version_schema = T.StructType([empty.schema[c] for c in version_cols])
    history = HistoryTable(
        spark, root, version_schema, spec.primary_keys, spec.sequence_by, lambda: hash_order(hash_columns)
    )

    def prepare(batch: DataFrame) -> DataFrame:
        return stage(batch, spec, clock).select(*version_cols)

    upsert_stream(source, history, checkpoint, prepare)
    return history


def customer_history_stream(
    spark: SparkSession,
    spec: TableSpec,
    source: DataFrame,
    root: str,
    checkpoint: str,
    clock: _dt.datetime | None = None,
) -> HistoryTable:
    """Type 2 customer history from a stream of raw customer rows."""
    return version_history_stream(spark, spec, source, root, checkpoint, ["email", "age", "country"],
                                  CUSTOMER_HASH_COLUMNS, clock)


def order_history_stream(
    spark: SparkSession,
    spec: TableSpec,
    source: DataFrame,
    root: str,
    checkpoint: str,
    clock: _dt.datetime | None = None,
) -> HistoryTable:
    """Type 2 order history (moves between order dates kept) from a stream of raw order rows."""
    return version_history_stream(spark, spec, source, root, checkpoint,
                                  ["customer_id", "amount", "status", "order_date"], ORDER_HASH_COLUMNS, clock)
