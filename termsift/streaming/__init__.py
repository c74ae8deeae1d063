"""Structured Streaming jobs: the change feed and the request log as streams."""
