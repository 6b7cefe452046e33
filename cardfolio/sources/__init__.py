"""Readers and writers for input tables, the warehouse, CSV files, versioned outputs and scratch space."""
