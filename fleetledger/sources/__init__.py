"""Data sources and sinks: input directories, stored tables, JSON snapshots and databases."""
