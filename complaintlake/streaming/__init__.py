"""Structured Streaming jobs over the landed feed and the fetched feed pages."""
