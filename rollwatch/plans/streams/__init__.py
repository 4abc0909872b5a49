"""Streaming jobs run over all data currently available in the input tables."""
