"""Structured Streaming jobs over raw arrival files landing in a folder."""
