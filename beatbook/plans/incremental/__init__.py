"""Change detection between downloads, and incremental updates to stored tables."""
