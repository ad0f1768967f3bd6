"""DataFrame operators: each takes and returns DataFrames, for tables and streams."""
