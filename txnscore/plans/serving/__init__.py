"""Queries that score traffic and support the analysts who act on the scores."""
