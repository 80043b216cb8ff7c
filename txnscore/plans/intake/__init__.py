"""Queries that load, publish, profile and prepare transactions."""
