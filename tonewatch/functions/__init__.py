"""Column-to-column expressions that work in both batch and streaming queries."""
