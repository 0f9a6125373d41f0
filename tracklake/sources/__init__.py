"""Data sources and sinks: the table store, explicit schemas and delivered CSV files."""
