"""Batch jobs, grouped by domain.

Every job is called as ``job(spark, data_dir, store_dir=None)`` and returns a DataFrame. It reads the snapshot in
``data_dir`` with any changes that earlier jobs committed to ``store_dir``, and commits its own writes to that store;
see ``tracklake.sources.store``.
"""
