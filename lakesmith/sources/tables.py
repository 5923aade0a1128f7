"""Tables: scans, DDL, appends and partitioned targets on plain Parquet.

Raw tables are Parquet datasets read with a declared schema (nothing is
inferred at read time).  Catalog tables are created with ordinary Spark SQL DDL
``USING parquet``. Curated tables are kept current by overwriting the
partitions that a batch touches (see :mod:`lakesmith.streaming.store`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Location of the Parquet dataset ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Batch scan; projected columns and later filters reach the Parquet reader."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A few rows of plain values as part of the query itself, so no Python worker has to start for them."""
    if not rows:
        return spark.createDataFrame([], schema)
    values = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields, strict=True)]) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*values)))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, comment: str = "") -> None:
    """``CREATE SCHEMA IF NOT EXISTS``; running it again changes nothing."""
    extra = f" COMMENT {_sql_text(comment)}" if comment else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}{extra}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: Sequence[str] = (),
    comment: str = "",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Idempotently create a typed, commented Parquet table at ``location``.

    ``name`` may be ``schema.table``.  Column comments come from the fields'
    ``comment`` metadata.
    """
    cols = []
    for f in schema.fields:
        text = f"{_quote(f.name)} {f.dataType.simpleString()}"
        if f.metadata.get("comment"):
            text += f" COMMENT {_sql_text(f.metadata['comment'])}"
        cols.append(text)
    parts = [f"CREATE TABLE IF NOT EXISTS {'.'.join(_quote(p) for p in name.split('.'))} ({', '.join(cols)})"]
    parts.append("USING parquet")
    if partition_by:
        parts.append(f"PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})")
    if comment:
        parts.append(f"COMMENT {_sql_text(comment)}")
    if properties:
        props = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in properties.items())
        parts.append(f"TBLPROPERTIES ({props})")
    parts.append(f"LOCATION {_sql_text(location)}")
    spark.sql(" ".join(parts))


def append_rows(df: DataFrame, table: str) -> None:
    """Append by column position; a rerun appends the same rows again."""
    df.write.insertInto(table, overwrite=False)


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {r["key"]: r["value"] for r in rows}


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists", dynamic: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    With ``dynamic``, mode "overwrite" replaces only the partitions that ``df`` has rows for.

    Rows are first clustered on the partition columns with a ``rebalance``
    hint, so each task writes few partition folders (few, large files rather
    than one small file per task and partition), while adaptive execution
    splits a hot partition value over several tasks instead of one.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    overwrite = "dynamic" if dynamic else "static"
    writer_df.write.mode(mode).option("partitionOverwriteMode", overwrite).partitionBy(*partition_by).parquet(path)
