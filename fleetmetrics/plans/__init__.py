"""Batch jobs that read from storage and write output tables. Each is safe to rerun."""
