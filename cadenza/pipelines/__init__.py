"""Pipelines: jobs that load the stored tables and rebuild the reports.

Each takes its inputs as DataFrames and a ``TableStore`` to write to, and
returns a DataFrame describing what it did (read back from the store).
"""
