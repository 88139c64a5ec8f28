"""DataFrame-in, DataFrame-out operators over every series at once."""
