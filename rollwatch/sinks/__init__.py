"""Sinks for tables and published files. All writes are idempotent."""
