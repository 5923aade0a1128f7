"""Shared plumbing for the job entry points: reading raw tables, cutoffs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.session import use_utc
from lakesmith.sources.tables import read_table, table_path
from lakesmith.spec import TableSpec, load_job

# Loads before this instant form the "earlier state" in the two-state jobs.
EARLIER_STATE_CUTOFF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)
# Loads before this instant form the first run of the two-run jobs.
FIRST_RUN_CUTOFF = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw table of ``base_dir`` under a UTC session."""
    use_utc(spark)
    return read_table(spark, table_path(base_dir, name))


def table_spec(name: str) -> TableSpec:
    """The bundled configuration of table ``name`` (customers or orders)."""
    return load_job().table(name)


def loaded_before(column: str, cutoff: _dt.datetime):
    return F.col(column) < F.lit(cutoff).cast("timestamp")
