"""Batch and streaming fraud scoring for payment transactions with PySpark."""
