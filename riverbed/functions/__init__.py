"""Column expressions: text, payload (JSON / delimited), time and geometry."""
