"""Structured Streaming jobs over landed response pages."""
