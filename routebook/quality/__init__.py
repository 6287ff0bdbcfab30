"""Publish tables with data quality checks and record the results of each run."""
