"""Beatbook: cleaning, auditing and analysing crime and arrest records on Apache Spark."""

__version__ = "0.1.0"
