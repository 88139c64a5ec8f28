"""Column expressions: dates, accuracy measures, the normal quantile and inventory math."""
