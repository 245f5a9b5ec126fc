"""Idempotent Parquet and JDBC sinks whose writes are safe to retry after a failure."""
