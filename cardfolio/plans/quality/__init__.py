"""Data-quality audits: keys, foreign keys, types, duplicates and reconciliation."""
