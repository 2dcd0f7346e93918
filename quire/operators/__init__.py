"""DataFrame-to-DataFrame operators, grouped by processing stage."""
