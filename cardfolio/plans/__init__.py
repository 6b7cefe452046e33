"""Batch jobs. Each takes ``(spark, source)`` and returns its result as a DataFrame."""
