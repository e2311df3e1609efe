"""Structured Streaming jobs. Each can be stopped and resumed without data loss or duplicates."""
