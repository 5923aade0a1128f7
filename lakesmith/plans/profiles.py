"""Customer profile jobs: soft-delete updates and a change feed.

``profile_updates`` carries an ``is_deleted`` flag; ``customer_change_feed``
carries ``_change_type`` rows (insert, update pre- and post-images, delete).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import reference_sql as R
from lakesmith.functions.hashing import hash_order
from lakesmith.operators.changes import apply_deletes, history_ranges
from lakesmith.operators.dedup import CHANGE_TYPE, IS_DELETE, Deduplication, best_rows, feed_delete
from lakesmith.operators.dedup import union_by_name as union_relations
from lakesmith.plans.common import raw

UPDATES = "profile_updates"
FEED = "customer_change_feed"
PROFILE_HASH_COLUMNS = ("customer_id", "updated_at", "payload")
PREIMAGE = "update_preimage"


def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw(spark, base_dir, UPDATES)


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw(spark, base_dir, FEED)


def _newest(df: DataFrame, passing: Column | None = None) -> DataFrame:
    return best_rows(df, ["customer_id"], [F.col("updated_at").desc_nulls_last()], passing)


def dedup_hash_tiebreak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest update per customer; equal times go to the smallest row hash."""
    return _newest(_updates(spark, base_dir))


def dedup_soft_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best live update per customer plus every delete row, unranked."""
    return _newest(_updates(spark, base_dir), F.col("is_deleted"))


def dedup_soft_delete_lose_null_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """As dedup_soft_delete, but rows with a NULL flag are dropped (legacy option)."""
    newest = (F.col("updated_at").desc_nulls_last(),)
    return Deduplication(("customer_id",), newest, "flag", "is_deleted", null_flags="drop").apply(_updates(spark, base_dir))


def dedup_hard_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best upsert per customer plus every change-feed delete row, unranked."""
    return _newest(_feed(spark, base_dir), feed_delete())


def split_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change-feed row with ``is_delete`` marking the delete branch."""
    return _feed(spark, base_dir).withColumn(IS_DELETE, feed_delete())


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soft-delete updates and change-feed rows in one relation, by column name."""
    return union_relations(_updates(spark, base_dir), _feed(spark, base_dir))


def feed_changes(feed: DataFrame) -> DataFrame:
    """Change-feed rows that carry a key's state: keyed, and not pre-images."""
    return feed.filter(F.col("customer_id").isNotNull() & ~F.col(CHANGE_TYPE).eqNullSafe(F.lit(PREIMAGE)))


def feed_is_delete() -> Column:
    return F.col(CHANGE_TYPE).eqNullSafe(F.lit("delete"))


def flag_is_delete() -> Column:
    return F.coalesce(F.col("is_deleted"), F.lit(False))


def current_from_feed(feed: DataFrame, keep_state: bool = False) -> DataFrame:
    """Current profile per customer from change rows; deletes win ties and remove the key."""
    out = apply_deletes(feed_changes(feed), ["customer_id"], "updated_at", feed_is_delete(),
                        hash_order(PROFILE_HASH_COLUMNS), keep_state=keep_state)
    return out if keep_state else out.select("customer_id", "updated_at", "payload")


def current_from_updates(updates: DataFrame, keep_state: bool = False) -> DataFrame:
    """Current live profile per customer from soft-delete updates."""
    keyed = updates.filter(F.col("customer_id").isNotNull())
    out = apply_deletes(keyed, ["customer_id"], "updated_at", flag_is_delete(),
                        hash_order(PROFILE_HASH_COLUMNS), keep_state=keep_state)
    return out if keep_state else out.select("customer_id", "updated_at", "payload")


def cdc_apply_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_from_feed(_feed(spark, base_dir))


def soft_delete_current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_from_updates(_updates(spark, base_dir))


def change_feed_history(feed: DataFrame) -> DataFrame:
    """Type 2 history from change rows; a delete closes the key's last range."""
    changes = feed_changes(feed).withColumn("__del", feed_is_delete())
    ranges = history_ranges(changes, ["customer_id"], "updated_at",
                            [F.col("__del").desc(), *hash_order(PROFILE_HASH_COLUMNS)])
    ranges = ranges.filter(~F.col("__del"))
    return ranges.select("customer_id", "payload", "valid_from", "valid_to", "is_current")


def change_feed_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_feed_history(_feed(spark, base_dir))


# Reference SQL (DuckDB dialect) ----------------------------------------------------

_U, _F = UPDATES, FEED
_UPDATE_HASH = R.hash_of(["customer_id", "updated_at", "is_deleted", "payload", "loaded_at"],
                         instants=["updated_at", "loaded_at"])
_FEED_HASH = R.hash_of(["customer_id", "updated_at", "_change_type", "payload", "_commit_timestamp"],
                       instants=["updated_at", "_commit_timestamp"])
_PROFILE_ORDER = R.hash_order(list(PROFILE_HASH_COLUMNS), instants=["updated_at"])


def _best(source: str, hash_sql: str, columns: str, where: str = "TRUE") -> str:
    return f"""
SELECT {columns}, h AS _dedup_row_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, h,
                               {R.value_order(columns.split(", "))}) AS n
  FROM (SELECT *, {hash_sql} AS h FROM {source} WHERE {where}) t) r WHERE n = 1"""


_UPDATE_COLS = "customer_id, updated_at, is_deleted, payload, loaded_at"
_FEED_COLS = "customer_id, updated_at, _change_type, payload, _commit_timestamp"
DEDUP_HASH_TIEBREAK_SQL = _best(_U, _UPDATE_HASH, _UPDATE_COLS)
DEDUP_SOFT_DELETE_SQL = (
    _best(_U, _UPDATE_HASH, _UPDATE_COLS, "is_deleted IS NOT TRUE")
    + f"\nUNION ALL SELECT {_UPDATE_COLS}, NULL FROM {_U} WHERE is_deleted IS TRUE"
)
DEDUP_SOFT_DELETE_LOSE_NULL_FLAGS_SQL = (
    _best(_U, _UPDATE_HASH, _UPDATE_COLS, "is_deleted IS FALSE")
    + f"\nUNION ALL SELECT {_UPDATE_COLS}, NULL FROM {_U} WHERE is_deleted IS TRUE"
)
DEDUP_HARD_DELETE_SQL = (
    _best(_F, _FEED_HASH, _FEED_COLS, "_change_type IS DISTINCT FROM 'delete'")
    + f"\nUNION ALL SELECT {_FEED_COLS}, NULL FROM {_F} WHERE _change_type = 'delete'"
)
SPLIT_DELETES_SQL = f"SELECT *, coalesce(_change_type = 'delete', false) AS is_delete FROM {_F}"
UNION_BY_NAME_SQL = f"SELECT * FROM {_U} UNION ALL BY NAME SELECT * FROM {_F}"


def _current_sql(source: str, is_delete: str, where: str) -> str:
    return f"""
SELECT customer_id, updated_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY updated_at DESC NULLS LAST, d DESC, {_PROFILE_ORDER}) AS n
  FROM (SELECT *, {is_delete} AS d FROM {source} WHERE customer_id IS NOT NULL AND {where}) t) r
WHERE n = 1 AND NOT d"""


CDC_APPLY_DELETES_SQL = _current_sql(_F, "coalesce(_change_type = 'delete', false)",
                                     "_change_type IS DISTINCT FROM 'update_preimage'")
SOFT_DELETE_CURRENT_PROFILES_SQL = _current_sql(_U, "coalesce(is_deleted, false)", "TRUE")
CHANGE_FEED_HISTORY_SCD2_SQL = f"""
SELECT customer_id, payload, valid_from, valid_to, valid_to IS NULL AS is_current FROM (
  SELECT customer_id, payload, d, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY d DESC, {_PROFILE_ORDER}) AS n
    FROM (SELECT *, coalesce(_change_type = 'delete', false) AS d FROM {_F}
          WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
            AND _change_type IS DISTINCT FROM 'update_preimage') t) r
  WHERE n = 1) c
WHERE NOT d"""
