"""Desk pick lists and bundles."""
