"""Readers: declared-schema tables, JDBC and catalog databases, HTTP fetches, rate documents."""
