"""Reading downloads, and storing tables, snapshots and intermediate results."""
