"""Layer schemas and typed, commented raw tables in the session catalog.

Creating the schemas and tables is idempotent (``IF NOT EXISTS``); the raw
rows are then appended once by position.  Each run uses its own table names
and folders, so a rerun in the same session starts from empty tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakesmith.plans.common import raw
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import append_rows, create_schema, create_table

LAYERS = {
    "bronze": "Raw tables as received",
    "silver": "Cleaned, curated tables",
    "quarantine": "Rows rejected by drop rules",
}

# Column descriptions of the raw customer table.
CUSTOMER_COLUMN_COMMENTS = {
    "cust_id": "Customer key as received",
    "email": "Email address as typed",
    "age": "Age as text",
    "country": "Country name as typed",
    "updated_at": "When this version was made; orders a key's versions",
    "loaded_at": "When the row landed",
}


def commented(schema: T.StructType, comments: dict[str, str]) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, f.dataType, f.nullable, {"comment": comments.get(f.name, "")}) for f in schema.fields]
    )


def create_raw_customer_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the layer schemas and a typed, commented raw customer table, then load it."""
    source = raw(spark, base_dir, "bronze_customers")
    for schema, comment in LAYERS.items():
        create_schema(spark, schema, comment)
    name = f"bronze.customers_{uuid.uuid4().hex[:8]}"
    location = new_run_dir(spark, "bronze-customers")
    schema = commented(source.schema, CUSTOMER_COLUMN_COMMENTS)
    for _ in range(2):
        create_table(spark, name, schema, location, comment="Raw customer versions",
                     properties={"layer": "bronze"})
    append_rows(source, name)
    return spark.table(name)
