"""Storage for Parquet tables, CSV exports, logs and scratch space on any Hadoop-compatible file system."""
