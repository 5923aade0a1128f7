"""Each user's latest valid event of each kind, from the shared events table.

A compact end-to-end use of the building blocks: a rename-and-upper-case step,
a derived date, a drop rule, and a composite-key deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.dedup import best_rows
from lakesmith.operators.quality import expect
from lakesmith.operators.transforms import derived
from lakesmith.plans.common import raw
from lakesmith.spec import Action, Rule

VALID_EVENT_RULES = (
    Rule("known_user", "user_id IS NOT NULL", Action.DROP),
    Rule("meaningful_value", "value >= 5", Action.DROP),
)

# Reference result as SQL over the same table, for tests.
LATEST_VALID_EVENT_PER_KIND_SQL = """
SELECT user_id, event_kind, event_id, ts, value, CAST(ts AS DATE) AS event_date FROM (
  SELECT user_id, upper(event_type) AS event_kind, event_id, ts, value,
         row_number() OVER (PARTITION BY user_id, upper(event_type)
                            ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
                                     value DESC NULLS LAST) AS n
  FROM events WHERE user_id IS NOT NULL AND value >= 5
) t WHERE n = 1
"""


def latest_valid_events(events: DataFrame) -> DataFrame:
    """One row per (user_id, event_kind): latest ts, then highest event_id and value."""
    kinds = events.withColumn("event_kind", F.upper("event_type"))
    kept = expect(kinds, VALID_EVENT_RULES)
    ordering = [F.col(c).desc_nulls_last() for c in ("ts", "event_id", "value")]
    best = best_rows(kept, ["user_id", "event_kind"], ordering, hashed=False)
    best = derived(best, "event_date", "CAST(ts AS DATE)")
    return best.select("user_id", "event_kind", "event_id", "ts", "value", "event_date")


def latest_valid_event_per_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_valid_events(raw(spark, base_dir, "events"))
