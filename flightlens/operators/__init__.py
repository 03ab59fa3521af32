"""DataFrame operators.  Each takes DataFrames (and plain parameters) and
returns a DataFrame; none collects rows to the driver."""
