"""Apply the reaction and request logs to the platform's tables.

The logs are unvalidated and may contain late-arriving or duplicate rows. Every job deduplicates by ID and orders by
timestamp, then ID. Results are computed with joins, aggregations and running aggregates instead of row-by-row replay,
so a skewed user, track or playlist key does not end up in a single task.
"""
