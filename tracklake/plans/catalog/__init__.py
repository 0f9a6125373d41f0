"""Catalog queries: denormalized views, listings, genres, playlists and search."""
