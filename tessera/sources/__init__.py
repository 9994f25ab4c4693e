"""Readers and writers: the input tables, the ingest stores, file streams and JDBC."""
