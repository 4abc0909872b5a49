"""Batch jobs. Each runs operators, writes the output, logs a summary and returns the result."""
