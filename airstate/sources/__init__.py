"""Readers and writers: input tables, feed responses and the Parquet store."""
