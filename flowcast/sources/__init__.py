"""Readers and writers: Parquet tables, text exports, ingest into stores, JDBC."""
