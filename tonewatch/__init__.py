"""Sentiment and toxicity monitoring for forum posts, as Spark jobs."""

__version__ = "0.1.0"
