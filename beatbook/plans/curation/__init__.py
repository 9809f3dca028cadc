"""Curation of raw downloads into typed crime and arrest tables with primary keys."""
