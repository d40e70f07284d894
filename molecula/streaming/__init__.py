"""Structured Streaming jobs over reads arriving as files."""
