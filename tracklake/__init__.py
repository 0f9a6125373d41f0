"""Spark jobs for a music platform: ingestion, catalogue views, search, statistics, recommendations and change logs."""

from tracklake.session import build_session
from tracklake.sources.store import Store

__all__ = ["Store", "build_session"]
__version__ = "0.1.0"
