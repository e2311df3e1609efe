"""Data sources and sinks: input tables, message topics, files and stored tables."""
