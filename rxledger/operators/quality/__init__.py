"""Data quality checks, audits and profiling for the source tables."""
