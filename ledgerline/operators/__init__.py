"""DataFrame-in, DataFrame-out operators of the warehouse: layers, reports, checks and merges."""
