"""Readers for Parquet tables, landing directories, zip archives, pick lists and JSON documents.

File readers return the same columns as the corresponding tables, so operators accept either source.
"""
