"""Batch jobs that write to a `Store`. Each is safe to interrupt at any point and rerun."""
