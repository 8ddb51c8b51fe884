"""Readers and writers: declared-schema Parquet tables, JSON records, JDBC,
the statistics API and message queues."""
