"""Change data capture on plain DataFrames: upserts, deletes, history, diffs.

* :func:`merge_latest` - type 1 upsert: the stored row and the incoming rows
  of a key compete under one total order and one survives.  Because "best row
  per key" is associative, commutative and idempotent, any split of the input
  into batches, in any order, gives the same table, and a replayed batch
  changes nothing.
* :func:`apply_deletes` - current rows when deletes are ranked with upserts:
  a key whose top row is a delete is absent, and the delete is retained as
  state so an older upsert arriving later cannot bring it back.
* :func:`history_ranges` - type 2 history with ``[valid_from, valid_to)``.
* :func:`change_rows` - the insert / update / delete rows between two states.
* :func:`detect_changes` - rows new or changed since an earlier state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.operators.dedup import top_one

CHANGE_TYPE = "_change_type"
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str], orders: Sequence[Column]) -> DataFrame:
    """``top1(current UNION incoming)`` per key; keys compare NULL-safe."""
    rows = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    return top_one(rows, keys, orders)


def apply_deletes(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    is_delete: Column,
    tie_orders: Sequence[Column] = (),
    keep_state: bool = False,
) -> DataFrame:
    """Current rows per key when deletes compete with upserts.

    Order: ``sequence_by`` highest first (NULL lowest), a delete before any
    upsert at equal sequence, then ``tie_orders``.  With ``keep_state`` the
    winning deletes are kept (with ``__is_delete``) so the result can serve as
    the stored state of an incremental job; otherwise they are removed.
    """
    flagged = df.withColumn("__is_delete", F.coalesce(is_delete, F.lit(False)))
    orders = [F.col(sequence_by).desc_nulls_last(), F.col("__is_delete").desc(), *tie_orders]
    top = top_one(flagged, keys, orders)
    if keep_state:
        return top
    return top.filter(~F.col("__is_delete")).drop("__is_delete")


def with_covered(df: DataFrame, deletions: DataFrame, key: str, time: str, deletion_key: str, deleted_at: str) -> DataFrame:
    """``df`` with ``_covered``: whether a deletion of exactly the row's key is as new as the row or newer.

    A NULL time is the lowest on both sides: any deletion of its key covers an undated row, and
    an undated deletion covers only undated rows. NULL keys match nothing. Deletions are first
    reduced to the newest of each key, so repeats and their order don't matter.
    """
    newest = deletions.filter(F.col(deletion_key).isNotNull()).groupBy(F.col(deletion_key).alias("__key")).agg(F.max(deleted_at).alias("__deleted"))
    covered = F.col("__key").isNotNull() & (F.col(time).isNull() | F.coalesce(F.col("__deleted") >= F.col(time), F.lit(False)))
    return df.join(newest, F.col(key) == F.col("__key"), "left").withColumn("_covered", covered).drop("__key", "__deleted")


def history_ranges(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tie_orders: Sequence[Column],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
    chunk_unit: str = "day",
) -> DataFrame:
    """Type 2 history: one row per (key, sequence) with its validity range.

    Rows with a NULL key or sequence are left out.  Among rows sharing a key and
    sequence the first under ``tie_orders`` is kept.  ``valid_to`` is the key's
    next higher sequence, NULL for the current row.

    Skew: a key's versions are not gathered in one task.  Rows are clustered by
    (key, sequence truncated to ``chunk_unit``) and ranges are computed inside
    each chunk; the range that crosses into the next chunk is closed with that
    chunk's first sequence, taken from a small table of chunk starts (one row
    per key and chunk, built from a column-pruned partial aggregate).  That
    table is joined to the rows before the window, so the rows are shuffled
    once and a hot key is spread over as many tasks as it has active chunks.
    """
    chunk = "__chunk"
    seq = F.col(sequence_by)
    rows = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], seq.isNotNull()))
    rows = rows.withColumn(chunk, F.date_trunc(chunk_unit, seq))
    # Small table: each (key, chunk) with the first sequence of the key's next chunk.
    starts = rows.groupBy(*keys, chunk).agg(F.min(seq).alias("__start"))
    per_key = Window.partitionBy(*keys).orderBy(F.col(chunk).asc())
    starts = starts.withColumn("__next_chunk", F.lead("__start").over(per_key)).drop("__start")
    # Joined before the window, so the rows are shuffled once, by (key, chunk).
    rows = rows.join(starts, [*keys, chunk], "inner")
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(seq.asc(), *tie_orders)
    firsts = rows.withColumn("__prev", F.lag(seq).over(in_chunk)).filter(
        F.col("__prev").isNull() | (F.col("__prev") != seq)
    )
    out = firsts.withColumn("__next", F.lead(seq).over(in_chunk))
    out = out.withColumn(valid_from, seq).withColumn(valid_to, F.coalesce("__next", "__next_chunk"))
    out = out.withColumn(is_current, F.col(valid_to).isNull())
    return out.drop(chunk, "__prev", "__next", "__next_chunk")


def change_rows(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    include_deletes: bool = True,
) -> DataFrame:
    """Change rows turning ``before`` into ``after`` (one row per key each side).

    A key only in ``after`` gives ``insert``; a key in both with any compared
    value different (NULL equal to NULL) gives ``update_preimage`` with the old
    values and ``update_postimage`` with the new; a key only in ``before``
    gives ``delete`` with its old values.  One full outer join on the keys and
    one pass: no branch is recomputed.
    """
    b = before.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in compare], F.lit(True).alias("__in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"__a_{c}") for c in compare], F.lit(True).alias("__in_a"))
    j = b.join(a, list(keys), "full_outer")
    in_b = F.coalesce(F.col("__in_b"), F.lit(False))
    in_a = F.coalesce(F.col("__in_a"), F.lit(False))
    differs = reduce(
        lambda x, y: x | y,
        [~F.col(f"__b_{c}").eqNullSafe(F.col(f"__a_{c}")) for c in compare],
        F.lit(False),
    )

    def image(side: str, kind: str) -> Column:
        return F.struct(*[F.col(f"__{side}_{c}").alias(c) for c in compare], F.lit(kind).alias(CHANGE_TYPE))

    entries = [
        F.when(in_a & ~in_b, image("a", INSERT)),
        F.when(in_a & in_b & differs, image("b", PREIMAGE)),
        F.when(in_a & in_b & differs, image("a", POSTIMAGE)),
    ]
    if include_deletes:
        entries.append(F.when(in_b & ~in_a, image("b", DELETE)))
    exploded = j.select(*keys, F.explode(F.array_compact(F.array(*entries))).alias("__c"))
    return exploded.select(*keys, *[F.col(f"__c.{c}").alias(c) for c in compare], F.col(f"__c.{CHANGE_TYPE}"))


def rows_in_changed_buckets(new: DataFrame, old: DataFrame, keys: Sequence[str], columns: Sequence[str], buckets: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables in the key buckets whose contents differ.

    A bucket's checksums are sums over hashes of its rows, so row order doesn't matter and each
    task sums its own rows first. Two 64-bit sums and a row count make equal checksums of
    different buckets as good as impossible. Only rows of the buckets that differ are left to
    be shuffled and joined; take about one bucket for every hundred rows.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("__bucket")
    # fields as a struct's text, as a hash of columns skips NULLs
    row = F.to_json(F.struct(*keys, *columns), {"ignoreNullFields": "false"})
    # halves of 32 bits, whose sums can't overflow
    halves = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), shift).bitwiseAND(F.lit(0xFFFFFFFF)) for seed in (1, 2) for shift in (0, 32)]
    sums = lambda df, sign: df.groupBy(bucket).agg(F.count("*").alias("n"), *[F.sum(h).alias(f"s{i}") for i, h in enumerate(halves)]).selectExpr("__bucket", f"{sign} * n as n", *[f"{sign} * s{i} as s{i}" for i in range(4)])
    totals = sums(new, 1).unionByName(sums(old, -1)).groupBy("__bucket").agg(*[F.sum(c).alias(c) for c in ("n", "s0", "s1", "s2", "s3")])
    differ = totals.filter("n != 0 or s0 != 0 or s1 != 0 or s2 != 0 or s3 != 0").select("__bucket")
    inside = lambda df: df.withColumn("__bucket", bucket).join(differ, "__bucket", "left_semi").drop("__bucket")
    return inside(new), inside(old)


def detect_changes(
    new: DataFrame,
    old: DataFrame,
    keys: Sequence[str],
    hash_column: str,
    change: str = "change",
) -> DataFrame:
    """Rows of ``new`` whose (key, hash) is not in ``old``; ``old`` has one row per key.

    ``change`` is ``'new'`` when ``old`` has no row for the key, else
    ``'changed'``.  One left join on the keys.
    """
    o = old.select(*keys, F.col(hash_column).alias("__old_hash"))
    j = new.join(o, list(keys), "left")
    j = j.filter(F.col("__old_hash").isNull() | (F.col("__old_hash") != F.col(hash_column)))
    j = j.withColumn(change, F.when(F.col("__old_hash").isNull(), F.lit("new")).otherwise(F.lit("changed")))
    return j.drop("__old_hash")
