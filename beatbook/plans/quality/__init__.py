"""Data quality checks for the downloads: audits, profiles, keys, record linkage and coordinates."""
