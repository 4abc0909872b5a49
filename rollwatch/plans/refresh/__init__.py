"""End-to-end nightly refresh."""
