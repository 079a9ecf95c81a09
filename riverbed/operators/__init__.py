"""DataFrame operators: changelog tables, joins, aggregates, windows, reshaping
and model training. Each takes and returns DataFrames and never collects its
input to the driver."""
