"""Structured Streaming jobs over the export read as a stream."""
