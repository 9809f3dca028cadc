"""Crime and arrest trends over time, and reporting, arrest and booking delays."""
