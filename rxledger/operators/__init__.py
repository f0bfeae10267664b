"""Reports and models as functions from `Tables` to DataFrames, grouped by subject."""
