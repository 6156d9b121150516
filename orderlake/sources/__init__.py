"""Data sources and sinks: the landing directory, Parquet tables, the catalog and snapshots."""
