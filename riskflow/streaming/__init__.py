"""Structured Streaming jobs with exactly-once writes to versioned tables."""
