"""Readers and writers: raw tables, the snapshot store, archives, JDBC, Parquet."""
