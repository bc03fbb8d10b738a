"""Runnable jobs and queries: each takes a SparkSession and the folder holding
the raw tables, and returns a DataFrame."""
