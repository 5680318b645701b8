"""Readers and writers: files, JDBC databases and catalog tables."""
