"""Queries that fit models."""
