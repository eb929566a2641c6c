"""Sinks for tables, the point store and document collections."""
