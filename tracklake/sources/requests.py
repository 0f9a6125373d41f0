"""Read the request log, which may contain late-arriving and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_ORDER = ["requested_at", "request_id"]


def of_kind(request_log: DataFrame, *kinds: str) -> DataFrame:
    """Filter the log to the given request kinds, keeping duplicates."""
    return request_log.filter(F.col("request_kind").isin(*kinds))


def distinct_requests(
    request_log: DataFrame, kinds: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the distinct requests of the given kinds, with their timestamp, id, kind and argument ``columns``."""
    return (
        of_kind(request_log, *kinds)
        .select(*REQUEST_ORDER, "request_kind", *columns)
        .distinct()
    )
