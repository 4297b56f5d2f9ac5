"""Structured Streaming jobs over the tick topic and the landing folder."""
