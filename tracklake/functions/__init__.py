"""Column expressions for parsing string values. Malformed input yields null instead of raising an error."""
