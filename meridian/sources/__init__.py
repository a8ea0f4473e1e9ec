"""Readers, writers and generators for the text and vector formats."""
