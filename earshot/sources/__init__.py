"""Data sources and sinks: Parquet tables, landing folders, databases and the tag service."""
