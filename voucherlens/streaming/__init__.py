"""Structured Streaming jobs over extract files arriving in a folder."""
