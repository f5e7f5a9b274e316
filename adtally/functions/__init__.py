"""Column expressions for timestamps, monetary amounts and sketches."""
