"""Structured Streaming jobs over transaction messages and incoming CSV files."""
