"""Batch recommendations for all tracks, artists, albums, users or requests."""
