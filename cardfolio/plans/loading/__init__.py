"""Incremental loads of products, signups, feed messages and CSV chunks. Each load is idempotent."""
