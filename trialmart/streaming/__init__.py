"""Structured Streaming jobs over landed study documents."""
