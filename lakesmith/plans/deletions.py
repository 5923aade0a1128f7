"""Customer deletion requests: kept in force in the curated table, and carried out in every layer.

A deletion covers the customer's versions up to its own time, so a newer version restores the
customer and an older one that lands later does not.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.hashing import hash_order
from lakesmith.operators.changes import with_covered
from lakesmith.plans import customers
from lakesmith.plans.common import FIRST_RUN_CUTOFF, loaded_before, raw, table_spec
from lakesmith.plans.silver import OUTCOME, SilverJob
from lakesmith.session import new_run_dir
from lakesmith.streaming.store import BATCH_COLUMN, HistoryTable, PartitionedTable, read_batches, write_batch


class CustomersWithDeletions:
    """The customer cleanup job together with a register of the deletions received so far."""

    def __init__(self, spark: SparkSession, root: str, raw_schema: T.StructType, deletion_schema: T.StructType, clock: _dt.datetime | None = None):
        self.spark, self.root, self.deletion_schema = spark, root.rstrip("/"), deletion_schema
        self.job = SilverJob(spark, table_spec("customers"), f"{self.root}/customers", raw_schema, clock)
        self.job.keep = lambda rows: self.covered(rows).filter("not _covered").drop("_covered")

    def deletions(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/deletions", self.deletion_schema)

    def covered(self, rows: DataFrame, key: str = "customer_id") -> DataFrame:
        """``rows`` with ``_covered``, by all deletions in the register."""
        return with_covered(rows, self.deletions(), key, "updated_at", "customer_id", "deleted_at")

    def run(self, rows: DataFrame, deletions: DataFrame, batch_id: int) -> None:
        """Take in new versions and deletions, in whatever order they came; a replay changes nothing."""
        write_batch(deletions.select(*self.deletion_schema.names), f"{self.root}/deletions", batch_id)
        self.job.curated.erase(self.covered)
        self.job.process_batch(rows, batch_id)

    def current(self) -> DataFrame:
        return self.job.current()


def customers_current_with_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated customers without the deleted ones, from two runs: loads up to 2023, then the rest."""
    rows, deletions = raw(spark, base_dir, customers.SOURCE), raw(spark, base_dir, "customer_deletions")
    job = CustomersWithDeletions(spark, new_run_dir(spark, "customers-with-deletions"), rows.schema, deletions.schema)
    first = loaded_before("loaded_at", FIRST_RUN_CUTOFF)
    job.run(rows.filter(first), deletions.filter(first), 0)
    job.run(rows.filter(~first), deletions.filter(~first), 1)
    return job.current()


class CustomerLayers:
    """Every stored layer of the customer job: raw copy, staging and quarantine, current rows, history."""

    def __init__(self, spark: SparkSession, root: str, raw_schema: T.StructType, clock: _dt.datetime | None = None):
        self.job = SilverJob(spark, table_spec("customers"), f"{root}/customers", raw_schema, clock)
        with_batch = lambda schema: T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        self.raw = PartitionedTable(spark, self.job.raw_dir, with_batch(raw_schema), ["cust_id"], [BATCH_COLUMN])
        self.checked = PartitionedTable(spark, self.job.checked_dir, with_batch(self.job.checked_schema), ["customer_id"], [BATCH_COLUMN, OUTCOME], plain=[OUTCOME])
        versions = T.StructType([self.job.staged_schema[c] for c in customers.CUSTOMER_HASH_COLUMNS])
        self.history = HistoryTable(spark, f"{root}/history", versions, ["customer_id"], "updated_at", lambda: hash_order(customers.CUSTOMER_HASH_COLUMNS))

    def load(self, rows: DataFrame, batch_id: int) -> None:
        self.job.process_batch(rows, batch_id)
        staged = self.job.staging(with_batch_id=True).filter(F.col(BATCH_COLUMN) == batch_id)
        self.history.upsert(staged, batch_id)

    def erase(self, deletions: DataFrame) -> dict[str, list[str]]:
        """Remove every row that a deletion covers; returns the folders rewritten in each layer.

        Deletions cover a customer's oldest versions, so the ranges of the versions that stay
        in the history remain right. The raw copy goes last: an erasure that stops halfway
        still finds there what it has to do.
        """
        covered = lambda key, time="updated_at": lambda rows: with_covered(rows, deletions, key, time, "customer_id", "deleted_at")
        self.job.curated.erase(covered("customer_id"))
        return {
            "history": self.history.table.erase(covered("customer_id", "valid_from")),
            "checked": self.checked.erase(covered("customer_id")),
            "raw": self.raw.erase(covered("cust_id")),
        }


def customers_erased_from_all_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw copy after all layers were built in two loads and all deletion requests carried out."""
    rows = raw(spark, base_dir, customers.SOURCE)
    layers = CustomerLayers(spark, new_run_dir(spark, "customers-erased"), rows.schema)
    first = loaded_before("loaded_at", FIRST_RUN_CUTOFF)
    layers.load(rows.filter(first), 0)
    layers.load(rows.filter(~first), 1)
    layers.erase(raw(spark, base_dir, "customer_deletions"))
    return layers.raw.read().drop(BATCH_COLUMN)


# Reference SQL (DuckDB dialect) ----------------------------------------------------

def _not_covered(rows: str, key: str) -> str:
    return f"""
SELECT r.* FROM ({rows}) r WHERE NOT EXISTS (
  SELECT 1 FROM customer_deletions d WHERE d.customer_id = r.{key}
     AND (r.updated_at IS NULL OR d.deleted_at >= r.updated_at))"""


CUSTOMERS_CURRENT_WITH_DELETES_SQL = _not_covered(customers.CUSTOMERS_TO_SILVER_SQL, "customer_id")
CUSTOMERS_ERASED_FROM_ALL_LAYERS_SQL = _not_covered("SELECT * FROM bronze_customers", "cust_id")
