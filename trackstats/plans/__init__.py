"""Reports as functions from DataFrames to lazy DataFrames."""
