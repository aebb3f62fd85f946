"""The analyses: lazy functions from card DataFrames to result DataFrames."""
