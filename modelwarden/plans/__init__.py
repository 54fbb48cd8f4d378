"""Batch jobs. Each takes a SparkSession and the location of its inputs, and returns a DataFrame."""
