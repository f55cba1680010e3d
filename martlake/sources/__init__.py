"""Readers for input tables, topics and JDBC stores."""
