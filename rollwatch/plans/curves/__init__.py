"""Futures curves, spreads and data quality checks on the source quotes."""
