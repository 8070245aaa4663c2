"""Readers and writers: the input tables, raw CSV files, the feedback log
and the artifacts that serving reads."""
