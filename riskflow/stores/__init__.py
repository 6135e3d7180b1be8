"""Feature store, run log and model registry, backed by versioned tables in a single workspace directory."""
