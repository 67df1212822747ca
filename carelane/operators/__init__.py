"""DataFrame-to-DataFrame operators; each takes its input tables as DataFrames."""
