"""Readers and writers: the raw post feed, Parquet tables, CSV labels and report sinks."""
