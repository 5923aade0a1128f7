"""DataFrame -> DataFrame operators: transforms, quality rules, deduplication, change capture, profiles."""
