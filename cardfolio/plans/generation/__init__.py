"""Synthetic portfolio generation at any scale. Output is deterministic for the same sizes and seed."""
