"""Feed configuration and multi-feed runs."""
