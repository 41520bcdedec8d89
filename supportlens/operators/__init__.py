"""DataFrame operators: each takes DataFrames and keyword options and returns a DataFrame."""
