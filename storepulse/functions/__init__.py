"""Column expressions for event time, row validation and report formatting."""
