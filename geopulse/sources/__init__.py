"""Readers and writers: Parquet tables, daily archives, CSV, JDBC and crawled pages."""
