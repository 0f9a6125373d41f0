"""Plain Python reference implementations that compute each job's expected output row by row.

Each function is named after its job, takes the tables as lists of dicts, and yields the expected rows as dicts. They
share no code with the library: files are parsed character by character, logs are replayed one row at a time, and
nearest neighbours are found by brute-force pairwise comparison.
"""
