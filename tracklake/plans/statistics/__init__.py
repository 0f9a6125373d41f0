"""Summary tables for the catalogue's descriptive charts. Rendering is left to downstream consumers."""
