"""Validate, clean and load delivered CSV files into the catalogue tables."""
