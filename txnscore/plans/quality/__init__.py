"""Queries that evaluate, explain and monitor saved models."""
