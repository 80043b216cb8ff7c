"""Readers and writers: tables, CSV exports, JSON lines, message channels and saved models."""
