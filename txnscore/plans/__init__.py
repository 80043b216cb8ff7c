"""Predefined queries over a data directory.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds the
tables described in ``txnscore.sources.tables``. A query that runs a job gives it a new directory in
the shared workspace and returns the job's output.
"""
