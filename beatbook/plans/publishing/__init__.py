"""The monthly pipeline run and plans for loading, exporting and publishing tables."""
