"""Line-by-line ingestion of CSV extracts, with an audit trail of every rejected line."""
