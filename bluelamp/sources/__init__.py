"""Readers and writers: project tables, CSV, JSON documents, JDBC, snapshots and the stop store."""
