"""Data quality checks that measure the impact of unvalidated source data on the marts."""
