"""Preparing text for training language models: deduplication, filtering, formatting and sharding."""
