"""Deduplication over the shared lineitem table.

(l_orderkey, l_linenumber) repeats in lineitem, so it serves as a natural
composite key with versions ordered by ship date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import reference_sql as R
from lakesmith.operators.dedup import best_rows
from lakesmith.plans.common import raw


def lineitem_composite_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest shipped version per order line, ties broken by the row hash."""
    return best_rows(raw(spark, base_dir, "lineitem"), ["l_orderkey", "l_linenumber"], [F.col("l_shipdate").desc_nulls_last()])


# Reference SQL (DuckDB dialect).  Doubles here stay within [0.001, 1e7), where
# DuckDB's and Spark's shortest text forms agree.
_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
            "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate"]
LINEITEM_COMPOSITE_DEDUP_SQL = f"""
SELECT {', '.join(_COLUMNS)}, h AS _dedup_row_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate DESC NULLS LAST, h,
                               {R.value_order(_COLUMNS)}) AS n
  FROM (SELECT *, {R.hash_of(_COLUMNS, locals_=['l_shipdate'])} AS h FROM lineitem) t) r WHERE n = 1"""
