"""DataFrame operators: each takes and returns DataFrames and handles all assets at once."""
