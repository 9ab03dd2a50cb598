"""Structured Streaming jobs over incoming files and live feeds."""
