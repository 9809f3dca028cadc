"""Fast approximate aggregations using mergeable sketches of bounded size."""
