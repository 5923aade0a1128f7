"""Incremental execution: batch-addressed outputs, versioned keyed tables, Structured Streaming runners."""
