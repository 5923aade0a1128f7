"""The jobs, each a function of (spark, base_dir) that reads raw tables under base_dir."""
