"""Structured Streaming jobs that keep keyed results current as input arrives."""
