"""Batch jobs that write tables and reports to locations chosen by the caller."""
