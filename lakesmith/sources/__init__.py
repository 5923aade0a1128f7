"""Reading raw tables, catalog DDL, appends and partitioned writes on Parquet."""
