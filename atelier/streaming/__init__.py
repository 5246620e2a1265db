"""Structured Streaming jobs over the visitor activity topic."""
