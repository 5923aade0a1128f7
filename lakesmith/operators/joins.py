"""Joins in time, where each row meets the version that was valid at its own time, and a filter before joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, since: str, values: Sequence[str], chunk_unit: str = "day",
) -> DataFrame:
    """``rows`` with ``values`` of the key's newest version whose ``since`` is at or before ``time``.

    Every row stays, once; without such a version, or with a NULL key or time, the values are
    NULL. ``versions`` has at most one row per key and ``since``; those with a NULL in either
    are ignored.

    Rows and versions are put into one relation and the last version is carried forward
    within each (key, ``chunk_unit`` of time). The version with which a chunk starts comes
    from a small table with one row per key and active chunk. A key that holds a large share
    of the rows is thus spread over its chunks, and no pairs of rows and versions arise.
    """
    known = lambda names: reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])
    own = [*keys, "__chunk"]
    kept = versions.filter(known([*keys, since])).select(
        *keys, F.date_trunc(chunk_unit, since).alias("__chunk"), F.col(since).alias("__time"), F.struct(*values).alias("__version")
    )
    usable = known([*keys, time])
    # rows that can't match are dealt over many groups, as they would all share one
    spread = F.when(usable, F.lit(0)).otherwise(1 + F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 16))).cast("int")
    asked = rows.select(
        *keys, F.date_trunc(chunk_unit, time).alias("__chunk"), F.col(time).alias("__time"), F.struct(*rows.columns).alias("__row"), spread.alias("__spread")
    )

    lasts = kept.groupBy(*own).agg(F.max_by("__version", "__time").alias("__version"))
    chunks = lasts.unionByName(asked.filter("__spread = 0").select(*own).distinct(), allowMissingColumns=True)
    chunks = chunks.groupBy(*own).agg(F.first("__version", ignorenulls=True).alias("__version"))
    earlier = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select(*own, F.last("__version", ignorenulls=True).over(earlier).alias("__start"))

    # a version at exactly a row's time comes before the row
    together = asked.unionByName(kept.withColumn("__spread", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(*own, "__spread").orderBy("__time", F.col("__row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = together.withColumn("__found", F.last("__version", ignorenulls=True).over(so_far)).filter("__row is not null")
    found = found.join(starts, own, "left").withColumn("__found", F.when(F.col("__spread") == 0, F.coalesce("__found", "__start")))
    return found.select("__row.*", *[F.col(f"__found.{c}").alias(c) for c in values])


def with_likely_key(df: DataFrame, keys: DataFrame, on: Sequence[str], bits: int = 1 << 27) -> DataFrame:
    """The rows of ``df`` whose key may be in ``keys``: all that are, and few others.

    The keys are hashed into a bitmap of at most ``bits`` bits (16 MB), which is sent to every
    task, so a join that follows shuffles only likely rows of a large table. NULL is a key value.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(bits))
    marks = keys.select(place.alias("__place")).groupBy(F.bitmap_bucket_number("__place").alias("__part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__place")).alias("__bits"))
    rows = df.withColumn("__place", place)
    bit = F.bitmap_bit_position(rows["__place"])
    byte = F.conv(F.hex(F.substring(marks["__bits"], (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(rows["__place"]) == marks["__part"]) & marked, "left_semi").drop("__place")
