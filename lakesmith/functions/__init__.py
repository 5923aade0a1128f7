"""Column-level building blocks: strict text parsers and the row hash.

Everything here returns a ``pyspark.sql.Column`` made of built-in Spark
expressions, so it stays inside whole-stage code generation and never
crosses into Python workers.
"""

from lakesmith.functions.hashing import hash_text, row_hash
from lakesmith.functions.parse import (
    parse_decimal,
    parse_integer,
    parse_iso_timestamp,
    strip_spaces,
    strip_whitespace,
)

__all__ = [
    "hash_text",
    "row_hash",
    "parse_decimal",
    "parse_integer",
    "parse_iso_timestamp",
    "strip_spaces",
    "strip_whitespace",
]
