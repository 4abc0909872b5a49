"""Scanner feeds."""
