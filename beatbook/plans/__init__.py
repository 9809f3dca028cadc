"""Batch jobs, grouped by topic.

Each job is a function that takes DataFrames. Its entry point takes `(spark, data_dir)`, runs the
job on the downloads landed in that folder and returns the result. Entry points that write output
use the shared scratch folder; call the job directly to choose the output location.
A `.sql` file named after an entry point holds the equivalent DuckDB query, as a cross-check.
"""
