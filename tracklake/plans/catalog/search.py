"""Answer all logged searches at once, or the ``search_terms`` that the caller gives.

Text matches a term if, both lower-cased, it contains it; ``%`` stands for any characters and ``_`` for one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import concat_distinct
from tracklake.functions.text import null_to_empty
from tracklake.operators.keyed import (
    flag_existing_keys,
    allow_skew_join,
    stack,
    with_counts,
)
from tracklake.operators.ordering import lowest_values, top_per_group
from tracklake.operators.patterns import leading_matches, top_matches
from tracklake.operators.result_pages import SEARCH_KEYS, first_pages
from tracklake.plans.catalog.relations import named_links
from tracklake.plans.catalog.views import account_details
from tracklake.session import materialize, create_local_df
from tracklake.sources.requests import distinct_requests, of_kind
from tracklake.sources.store import Store

MAX_TRACK_RESULTS = 10
PAGE_SIZE = 50


def _terms(store: Store, given: Sequence[str] | None) -> DataFrame:
    """Each distinct ``search_term``, given or else logged, with its lower-cased ``pattern``."""
    if given is None:
        terms = of_kind(store.read("request_log"), "search").select("search_term")
    else:
        terms = create_local_df(store.spark, zip(given), "search_term string")
    return terms.dropna().distinct().withColumn("pattern", F.lower("search_term"))


def search_tracks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    search_terms: Sequence[str] | None = None,
) -> DataFrame:
    """Per term, the ten lowest-numbered tracks whose title, artist name or album title matches.

    Only the links that match are named, so a search for one of a track's two artists shows that one.
    """
    store = Store(spark, data_dir, store_dir)
    terms = _terms(store, search_terms)
    titles = store.read("tracks").select("track_id", "track_title")
    fields = F.array(*map(F.lower, ("track_title", "artist_name", "album_title")))
    pairings = stack(
        [
            titles,
            named_links(store).drop("artist_id", "album_id").join(titles, "track_id"),
        ]
    )
    texts = (
        materialize(pairings)
        .withColumn("text", F.explode(fields))
        .dropna(subset="text")
    )

    # A track among a term's lowest is among the lowest of each of its texts that match, so those are enough.
    lowest = lowest_values(
        texts.select("text", "track_id").distinct(),
        ["text"],
        "track_id",
        MAX_TRACK_RESULTS,
    )
    grouped = lowest.groupBy("text").agg(
        F.collect_list("track_id").alias("track_ids"), F.min("track_id").alias("lead")
    )
    hits = leading_matches(terms, grouped, ["lead"], "lead", MAX_TRACK_RESULTS)
    found = hits.select("pattern", "text", F.explode("track_ids").alias("track_id"))
    return (
        lowest_values(found, ["pattern"], "track_id", MAX_TRACK_RESULTS)
        .join(texts, ["text", "track_id"])
        .join(terms, "pattern")
        .groupBy("search_term", "track_id", "track_title")
        .agg(
            concat_distinct("artist_name").alias("artist_names"),
            concat_distinct("album_title").alias("album_titles"),
        )
    )


def search_tracks_with_vectors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    search_terms: Sequence[str] | None = None,
) -> DataFrame:
    """Per term, ten tracks by title: first those that can seed an audio recommendation, then the shortest titles."""
    store = Store(spark, data_dir, store_dir)
    terms = _terms(store, search_terms)
    titles = store.read("tracks").select(
        "track_id", "track_title", F.lower("track_title").alias("text")
    )
    titles = flag_existing_keys(
        titles,
        store.read("track_audio").dropna(subset="audio_vector"),
        ["track_id"],
        "has_vector",
    )
    order = [F.desc("has_vector"), F.length("track_title"), "track_id"]
    best = top_matches(terms, titles, order, "track_id", MAX_TRACK_RESULTS)
    return best.join(terms, "pattern").select(
        "search_term", "place", "track_id", "track_title", "has_vector"
    )


def search_albums(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    search_terms: Sequence[str] | None = None,
) -> DataFrame:
    """Per term, the first page of albums by title, newest first, with the number of hits and any exact-title album."""
    store = Store(spark, data_dir, store_dir)
    terms = _terms(store, search_terms)
    albums = store.read("albums").select(
        "album_id", "album_title", "album_date_released"
    )
    exact = albums.groupBy(F.col("album_title").alias("search_term")).agg(
        F.min("album_id").alias("exact_album_id")
    )
    newest_first = [F.desc_nulls_first("album_date_released"), "album_id"]
    titles = albums.withColumns(
        {"texts": F.array(F.lower("album_title")), "scope": F.lit("")}
    )
    best = first_pages(
        terms.withColumn("scope", F.lit("")), titles, newest_first, PAGE_SIZE
    )
    return best.join(terms.join(exact, "search_term", "left"), "pattern").select(
        "search_term",
        "place",
        "album_id",
        "total",
        "exact_album_id",
        "album_title",
        "album_date_released",
    )


def admin_user_search(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Per user search, the first page of accounts by name or mail and by role, with their playlist counts.

    A missing term or role restricts nothing. Equal searches are answered once.
    """
    store = Store(spark, data_dir, store_dir)
    requests = distinct_requests(
        store.read("request_log"), ["user_search"], ["search_term", "user_role"]
    ).select(
        "request_id",
        F.lower(null_to_empty("search_term")).alias("pattern"),
        F.lower(null_to_empty("user_role")).alias("scope"),
    )
    fields = F.array(
        *map(F.lower, ("user_firstname", "user_lastname", "user_mail"))
    ).alias("texts")
    roles = F.array_distinct(F.array(F.lit(""), F.lower(null_to_empty("user_status"))))
    accounts = store.read("accounts").select(
        "user_id", fields, F.explode(roles).alias("scope")
    )

    by_term = first_pages(
        requests.filter(F.col("pattern") != ""), accounts, ["user_id"], PAGE_SIZE
    )
    by_role = top_per_group(
        accounts.drop("texts"), ["scope"], ["user_id"], PAGE_SIZE
    ).withColumn("pattern", F.lit(""))
    pages = stack([by_term, with_counts(by_role, accounts, ["scope"], "total")])
    details = allow_skew_join(account_details(spark, data_dir, store_dir), ["user_id"])
    answers = pages.join(details, "user_id").join(requests, SEARCH_KEYS)
    return answers.select(
        "request_id",
        "user_id",
        "total",
        "playlist_count",
        "user_mail",
        "user_status",
        "has_favorites",
    )
