"""Models trained on the feeds, each with its own evaluation metrics."""
