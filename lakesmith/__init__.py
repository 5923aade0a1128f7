"""Raw-to-curated cleanup jobs on Spark: column steps, quality rules, deduplication,
incremental upserts with deletes, version history and change feeds, in batch or as streams."""
