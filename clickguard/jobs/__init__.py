"""Batch jobs and reports. Each takes DataFrames and either returns a DataFrame or writes to the given tables."""
