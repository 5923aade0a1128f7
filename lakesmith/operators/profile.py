"""Source profiling: row counts, key counts, conditional counts, listings.

All aggregates are global or keyed aggregates that Spark combines map-side
(partial then final aggregation), so hot keys never gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.session import checkpoint_root


def _all_not_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("total_rows"))


def distinct_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Exact count of distinct keys with no NULL part; text compared exactly."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
    )


def approx_distinct_keys(df: DataFrame, table_name: str, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL keys (relative error ``rsd``)."""
    key = F.col(keys[0]) if len(keys) == 1 else F.struct(*[F.col(k) for k in keys])
    return df.filter(_all_not_null(keys)).agg(
        F.lit(table_name).alias("table_name"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_distinct_keys"),
    )


#: Precision of the stored sketches: 2^14 registers (16 KB), about 0.8 % standard error.
SKETCH_BITS = 14


def monthly_summaries(df: DataFrame, time: str, keys: Sequence[str]) -> DataFrame:
    """One row per month of ``time`` with its rows and a mergeable sketch of each key's values."""
    month = F.to_date(F.date_trunc("month", time)).alias("month")
    return df.groupBy(month).agg(F.count("*").alias("row_count"), *[F.hll_sketch_agg(k, SKETCH_BITS).alias(k) for k in keys])


def distinct_by_period(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows and different keys of every span of months, from `monthly_summaries` alone.

    Each first month's periods grow month by month, so a period costs one merge.
    """
    months = sorted(r[0] for r in summaries.select("month").distinct().collect())  # one row per month
    first = F.explode(F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m <= F.col("month")))
    spans = summaries.withColumn("first_month", first) if months else summaries.withColumn("first_month", F.col("month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select(
        "first_month", F.col("month").alias("last_month"), F.sum("row_count").over(so_far).alias("row_count"),
        *[F.hll_sketch_estimate(F.hll_union_agg(k).over(so_far)).alias(k) for k in keys],
    )


def count_where(predicate: Column) -> Column:
    """Rows matching ``predicate``; 0 (not NULL) when none do."""
    return F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint")


def sorted_with_position(df: DataFrame, sort_cols: Sequence[Column], tie_cols: Sequence[str]) -> DataFrame:
    """All rows with ``position`` = 1 + rows sorting strictly before (ties share it).

    Distributed, without a single-partition window: rows are range-partitioned
    on the sort columns (equal sort values share a partition; a hot key is split
    across partitions by its second column) and sorted inside each partition.
    ``monotonically_increasing_id`` then numbers rows in order within each
    partition; the partition's offset is the number of rows in earlier
    partitions, from a tiny per-partition count table.  Ties take the position
    of their first row through a window, after which the rows are brought into
    order again by their position.

    The sorted data is checkpointed (to the shared checkpoint folder) so the
    counts and the numbering see the same partitioning.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ranged = ranged.withColumn("__id", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranged = ranged.withColumn("__part", F.shiftright("__id", 33)).withColumn(
        "__local", F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    first_in_tie = F.min("__local").over(Window.partitionBy("__part", *tie_cols))
    out = ranged.join(F.broadcast(offsets), "__part").withColumn(
        "position", (F.col("__offset") + first_in_tie + F.lit(1)).cast("bigint")
    )
    return out.orderBy("position", "__id").drop("__id", "__part", "__local", "__offset")


def max_over_earlier(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out: str,
    chunk_unit: str = "day",
) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over the key's rows with a strictly smaller ``order_col``.

    Skew-safe: rows are windowed per (key, ``order_col`` truncated to
    ``chunk_unit``); earlier chunks contribute through a small table of
    per-chunk maxima (one row per key and chunk, from a column-pruned partial
    aggregate) with a running max over it, joined to the rows before the
    window so the rows are shuffled once.  A hot key is spread over its active
    chunks instead of one task.
    """
    chunk = "__chunk"
    rows = df.withColumn(chunk, F.date_trunc(chunk_unit, order_col))
    chunks = rows.groupBy(*keys, chunk).agg(F.max(value_col).alias("__chunk_max"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("__before", F.max("__chunk_max").over(before)).drop("__chunk_max")
    # Joined before the window, so the rows are shuffled once, by (key, chunk).
    rows = rows.join(chunks, [*keys, chunk], "inner")
    within = (
        Window.partitionBy(*keys, chunk)
        .orderBy(F.unix_micros(F.col(order_col)))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("__in_chunk", F.max(value_col).over(within))
    return rows.withColumn(out, F.greatest("__in_chunk", "__before")).drop(chunk, "__in_chunk", "__before")
