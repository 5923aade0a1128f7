"""Reading the corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.session import new_run_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Later steps reread the files instead of repeating the work, also after an executor is
    lost, and Spark plans their joins with the real size of the table.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bits of the set that `with_likely_ids` sends to all tasks: 16 MB at most.
ID_BITS = 27


def with_likely_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is among the first column of ``ids``, and a few others.

    A cheap filter before a join of long rows: the ids are sent as a bit set of bounded size.
    No row that belongs is lost; the more ids there are, the more others stay.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << ID_BITS))
    bit = lambda s: F.expr(f"shiftleft(1L, cast({s} & 63 as int))")
    bits = ids.select(slot(ids.columns[0]).alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.bit_or(bit("_slot")).alias("_bits"))
    near = rows.withColumn("_slot", slot(column))
    near = near.join(F.broadcast(bits), F.shiftright("_slot", 6) == F.col("_word"))  # at most 2^21 rows
    return near.filter(F.col("_bits").bitwiseAND(bit("_slot")) != 0).select(*rows.columns)
