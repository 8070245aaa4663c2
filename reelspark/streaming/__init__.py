"""Structured Streaming jobs over the feedback log: continuous ingest into a
day-partitioned log, and decayed trending sums kept current as state."""
