"""Readers and writers: Parquet tables with declared schemas, CSV, JSON documents."""
