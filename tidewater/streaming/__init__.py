"""Structured Streaming jobs over folders of arriving delivery files."""
