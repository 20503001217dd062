"""Continuous loading of landed sheet rows with Structured Streaming."""
