"""Structured Streaming jobs that incrementally update tables from the feeds.

Each ``start_*`` function takes streaming DataFrames and an output directory, and returns the running
query. The checkpoint is stored alongside the tables, so restarting with the same directory resumes
the query. Late data is never dropped, and results do not depend on micro-batch boundaries.
"""
