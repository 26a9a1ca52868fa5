"""Readers and writers: files, catalog tables, views and JDBC."""
