"""Readers and writers: the raw feeds, CSV folders, JDBC tables and catalog views."""
