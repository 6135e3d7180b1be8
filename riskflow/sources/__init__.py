"""Readers and writers for input tables, CSV and JSON files, catalog tables and versioned tables."""
