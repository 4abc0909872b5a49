"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and search."""
