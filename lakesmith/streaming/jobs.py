"""Structured Streaming runners for the cleanup, upsert and history jobs.

Every runner reads a source folder (or table) as a stream with a checkpoint,
runs with ``trigger(availableNow=True)`` - process everything that has
arrived, then stop - and is restartable: the checkpoint records which files
were read and which micro-batches were committed, so a rerun handles only new
rows.  Sinks are either Spark's exactly-once file sink (append-only copies) or
``foreachBatch`` writers addressed by batch id (see
:mod:`lakesmith.streaming.store`), which makes a replayed micro-batch
overwrite its own output instead of adding to it.

No watermark is set: lateness is unbounded, and late rows are ranked against
the stored state of their key instead of being dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.operators.dedup import top_one
from lakesmith.plans.silver import SilverJob
from lakesmith.session import path_exists, read_text, write_text
from lakesmith.streaming.store import HistoryTable, KeyedTable, next_batch_id, read_batches, write_batch
from lakesmith.streaming.totals import RunningTotals


def read_folder(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_stream_table(spark: SparkSession, name: str) -> DataFrame:
    """Rows arriving in the catalog table ``name`` as a stream."""
    return spark.readStream.table(name)


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def copy_stream(source: DataFrame, target: str, checkpoint: str) -> None:
    """Append every new source row to ``target`` exactly once (file sink)."""
    query = (
        source.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def copy_stream_to_table(source: DataFrame, table: str, checkpoint: str) -> None:
    """Append every new source row to the catalog table ``table`` exactly once."""
    writer = source.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    _finish(writer.trigger(availableNow=True).toTable(table))


def read_copy(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The rows a :func:`copy_stream` has committed (its sink log decides which files count)."""
    return spark.read.schema(schema).parquet(target)


def foreach_batch(source: DataFrame, checkpoint: str, target: str, handle: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Run ``handle`` on each micro-batch, numbered after all that ``target`` has seen.

    A new checkpoint counts its batches from 0 again. The target therefore remembers from
    where each checkpoint's batches count, by the query id in the checkpoint's metadata, so
    a new stream adds to what earlier ones left, and a replayed batch keeps its number.
    """
    spark = source.sparkSession
    first: list[int] = []

    def numbered(batch: DataFrame, batch_id: int) -> None:
        if not first:
            query = json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
            own = f"{target}/_streams/{query}.json"
            if not path_exists(spark, own):
                write_text(spark, own, json.dumps({"first": next_batch_id(spark, target)}))
            first.append(json.loads(read_text(spark, own))["first"])
        number = first[0] + batch_id
        write_text(spark, f"{target}/_batches/{number}", "")
        handle(batch, number)

    query = (
        source.writeStream.foreachBatch(numbered)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def silver_stream(source: DataFrame, job: SilverJob, checkpoint: str) -> None:
    """Run the cleanup job on each micro-batch: raw copy, staging, rules, upsert."""
    foreach_batch(source, checkpoint, job.root, lambda batch, batch_id: job.process_batch(batch, batch_id))


def upsert_stream(
    source: DataFrame,
    table: KeyedTable | HistoryTable | RunningTotals,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge each micro-batch (after ``prepare``) into a table of current rows, version history or totals.

    The prepared batch is persisted for the few actions of one merge and released afterwards,
    except for totals, which read it once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if isinstance(table, RunningTotals):
            table.upsert(prepare(batch), batch_id)
            return
        rows = prepare(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.upsert(rows, batch_id)
        finally:
            rows.unpersist()

    foreach_batch(source, checkpoint, table.root, handle)


def ranked_state_stream(source: DataFrame, keys: Sequence[str], rank: Column, root: str, checkpoint: str) -> DataFrame:
    """The row with the smallest ``rank`` of each key, kept in Spark's streaming state; returns the current rows.

    A late row is ranked against the state of its key, so no stored table is read. Each batch
    writes the winners of the keys it touched, and the newest of those is the current row:
    winners only ever get better. For many keys, set the session's state store to RocksDB.
    """
    spark, columns = source.sparkSession, source.columns
    best = source.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.min_by(F.struct(*columns), rank).alias("row"))
    schema = source.schema
    foreach_batch(best.select("row.*"), checkpoint, root, lambda batch, n: write_batch(batch, f"{root}/winners", n) and None, "update")
    winners = read_batches(spark, f"{root}/winners", schema, with_batch_id=True)
    return top_one(winners, keys, [F.col("batch_id").desc()]).select(*columns)
