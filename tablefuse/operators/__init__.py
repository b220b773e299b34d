"""Schema-agnostic DataFrame operators: they take column names and return lazy DataFrames."""
