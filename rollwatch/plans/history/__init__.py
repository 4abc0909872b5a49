"""Premium history builds, views and analytics."""
