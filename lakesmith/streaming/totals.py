"""Totals of a curated table, kept current from its change rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.operators.changes import CHANGE_TYPE, DELETE, PREIMAGE
from lakesmith.streaming.store import PartitionedTable, null_safe

EXACT = T.DecimalType(38, 9)


class RunningTotals:
    """Rows and the sum of ``amount`` per group (NULL being a group of its own).

    Old values of a change count negative and new ones positive. Amounts are added as
    decimals, so what leaves a total is exactly what entered it; they must be below 10^28.
    Each total remembers the last batch it took in, so a replayed batch counts once even if
    its first attempt wrote only some of the totals.
    """

    def __init__(self, spark: SparkSession, root: str, source: T.StructType, groups: Sequence[str], amount: str):
        self.root, self.groups, self.amount = root.rstrip("/"), tuple(groups), amount
        fields = [T.StructField("rows", T.LongType()), T.StructField("total", EXACT), T.StructField("last_batch", T.LongType())]
        self.table = PartitionedTable(spark, f"{self.root}/table", T.StructType([*[source[g] for g in groups], *fields]), groups)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        sign = F.when(F.col(CHANGE_TYPE).isin(PREIMAGE, DELETE), -1).otherwise(1)
        added = changes.groupBy(*self.groups).agg(
            F.sum(sign).alias("more_rows"), F.sum((F.col(self.amount) * sign).cast(EXACT)).cast(EXACT).alias("more_total")
        ).persist()  # read twice, and no larger than the totals
        try:
            self._add(added, batch_id)
        finally:
            added.unpersist()

    def _add(self, added: DataFrame, batch_id: int) -> None:
        folders = self.table.folders_of(added)
        if folders:
            stored = self.table.read(folders)
            both = stored.join(added, null_safe(stored, added, self.groups), "full_outer")
            new = F.col("more_rows").isNotNull() & (F.coalesce("last_batch", F.lit(-1)) < batch_id)
            moved = lambda old, more: F.coalesce(old, F.lit(0)) + F.when(new, F.coalesce(more, F.lit(0))).otherwise(0)
            self.table.overwrite(both.select(
                *[F.coalesce(stored[g], added[g]).alias(g) for g in self.groups],
                moved("rows", "more_rows").cast("long").alias("rows"), moved("total", "more_total").cast(EXACT).alias("total"),
                F.when(new, F.lit(batch_id)).otherwise(F.col("last_batch")).cast("long").alias("last_batch"),
            ))

    def current(self) -> DataFrame:
        """The groups that have rows."""
        return self.table.read().filter("rows > 0").select(*self.groups, "rows", F.col("total").cast("double").alias("total"))
