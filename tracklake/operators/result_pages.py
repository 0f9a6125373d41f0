"""Compute the first result page and total match count for many searches without enumerating every match.

A literal term's total comes from ``substrings`` and is also used to estimate how many ranked items must be scanned to
fill its page. Items are bucketed by rank into *bands*, each four times the size of the previous one. A term scans only
the bands up to that estimate, and continues only if its page is still incomplete. It therefore enumerates just a few
pages of matches, whatever its total. Very long patterns and those with inner wildcards are counted by enumerating their
matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.keyed import semi_join, allow_skew_join, stack, with_counts
from tracklake.operators.ordering import (
    Order,
    number_rows,
    top_per_group,
    top_with_total,
)
from tracklake.operators.patterns import match_patterns, matches
from tracklake.operators.substrings import containing_totals
from tracklake.session import materialize, materialize_with_metrics

SCOPE_KEYS = ["scope"]
SEARCH_KEYS = ["scope", "pattern"]
# Maximum number of leading bytes used to sort suffixes.
MAX_TERM_BYTES = 32

_BAND_GROWTH_FACTOR = 4.0
# A term's initial scan covers the bands expected to contain this many pages of matches.
_EXPECTED_PAGES = 2


def first_pages(
    searches: DataFrame, items: DataFrame, order: Order, limit: int
) -> DataFrame:
    """For each distinct ``pattern`` and ``scope``, return the top ``limit`` matching items of that scope in ``order``.

    An item matches if any of its ``texts`` does, as defined in ``patterns``. Each row contains the item's other columns,
    its rank (``place``) and the ``total`` number of matching items.
    """
    searches = materialize(
        searches.select(*SEARCH_KEYS)
        .dropna()
        .distinct()
        .withColumn("term", _literal_term()),
        True,
    )
    candidates = _contenders(semi_join(items, searches, SCOPE_KEYS), order, limit)
    totals = containing_totals(
        searches, candidates.filter("_copies > 0"), SCOPE_KEYS, F.col("_copies")
    )
    scope_sizes = allow_skew_join(
        candidates.groupBy(*SCOPE_KEYS).agg(F.sum("_copies").alias("size")), SCOPE_KEYS
    )
    search_stats = (
        searches.join(totals, [*SCOPE_KEYS, "term"], "left")
        .join(scope_sizes, SCOPE_KEYS)
        .filter("total IS NULL OR total > 0")
    )
    scan_depth = F.least(
        F.col("size"), F.col("size") * _EXPECTED_PAGES * limit / F.col("total")
    )
    pending = search_stats = materialize(
        search_stats.withColumns({"first": F.lit(0), "last": _band(scan_depth, limit)}),
        True,
    )

    pages, last_band = [], _band(F.col("size"), limit)
    while True:
        matches = listed_matches(
            pending.withColumn("_band", F.explode(F.sequence("first", "last"))),
            candidates,
        )
        pages.append(
            top_with_total(
                matches, SEARCH_KEYS, ["_rank"], limit, F.col("_copies")
            ).drop("place")
        )
        partially_scanned = with_counts(
            pending.filter(F.col("last") < last_band),
            stack(pages),
            SEARCH_KEYS,
            "found",
        )
        incomplete = partially_scanned.filter(
            F.col("found") < F.least("total", F.lit(limit))
        ).drop("found")
        pending, metrics = materialize_with_metrics(
            incomplete.withColumns(
                {"first": F.col("last") + 1, "last": F.col("last") + 2}
            ),
            as_table=True,
        )
        if not metrics["rows"]:
            break
    top_matches = top_per_group(
        stack(pages).withColumnRenamed("total", "_listed"),
        SEARCH_KEYS,
        ["_rank"],
        limit,
    )
    top_matches = top_matches.join(
        search_stats.select(*SEARCH_KEYS, "total"), SEARCH_KEYS
    ).withColumn("total", F.coalesce("total", "_listed"))
    return top_matches.select("pattern", *items.drop("texts").columns, "place", "total")


def listed_matches(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per matching search and candidate in the same scope and band, using the first text that matches."""
    texts = candidates.select("*", F.posexplode("texts").alias("_field", "text"))
    texts = texts.withColumn("texts", F.slice("texts", 1, F.col("_field")))
    has_earlier_match = F.exists("texts", lambda text: matches(text, "pattern"))
    return (
        match_patterns(searches, texts, [*SCOPE_KEYS, "_band"])
        .filter(~has_earlier_match)
        .drop("texts", "text", "_field")
    )


def _literal_term() -> Column:
    term = F.btrim("pattern", F.lit("%"))
    return F.when(~term.rlike("[%_]") & (F.octet_length(term) <= MAX_TERM_BYTES), term)


def _band(rank: Column, limit: int) -> Column:
    return F.floor(F.log(_BAND_GROWTH_FACTOR, 1 + (rank - 1) / limit))


def _contenders(items: DataFrame, order: Order, limit: int) -> DataFrame:
    """Keep the top ``limit`` items of each group with the same scope and texts, adding ``_rank`` and ``_band``.

    ``_copies`` is the full group size on the first row of each group and 0 on the rest.
    """
    items = items.withColumn("texts", F.array_compact("texts"))
    group_keys = [*SCOPE_KEYS, "texts"]
    duplicate_counts = items.groupBy(*group_keys).agg(
        F.count("*").alias("_copies"), F.lit(1).alias("place")
    )
    top_items = top_per_group(
        number_rows(items, SCOPE_KEYS, order, "_rank"), group_keys, ["_rank"], limit
    )
    candidates = (
        top_items.join(duplicate_counts, [*group_keys, "place"], "left")
        .drop("place")
        .fillna(0, "_copies")
    )
    return materialize(
        candidates.withColumn("_band", _band(F.col("_rank"), limit)), as_table=True
    )
