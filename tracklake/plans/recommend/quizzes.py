"""Generate listening quizzes by sampling tracks for each request.

Requests are never joined to all tracks that match their filters. Each distinct filter condition is stored as a bitmap
of tracks, and a filter is the intersection of its conditions' bitmaps. Identical filters are evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import id_list
from tracklake.functions.values import nested_literal, number
from tracklake.operators.bitmaps import (
    Intersections,
    make_set_name,
    build_bitmaps,
    unions,
    unions_of_small_sets,
    with_slots,
)
from tracklake.operators.keyed import allow_skew_join, stack
from tracklake.operators.ordering import number_rows, serial_numbers, top_per_group
from tracklake.operators.patterns import match_patterns, matches
from tracklake.operators.sampling import draw_from_pools, random_key
from tracklake.plans.changes.reactions import track_states
from tracklake.plans.recommend.tracks import tracks_near_seeds
from tracklake.session import run_in_parallel, materialize
from tracklake.sources.requests import distinct_requests
from tracklake.sources.store import Store

# Minimum listens for the high and medium popularity levels, and the minimum audio feature value for a track type.
HIGH_LISTENS_THRESHOLD = 5000
MEDIUM_LISTENS_THRESHOLD = 1000
TYPE_THRESHOLD = 0.5
POPULARITY_LEVELS = ["high", "medium", "low"]
TRACK_TYPES = ["instrumental", "spoken", "vocal"]

TRACKS_PER_QUIZ = 10
MAX_SEED_TRACKS = 5
MAX_RECOMMENDED_TRACKS = 200

# Condition added to every filter.
PLAYABLE_CONDITION = "file:yes"
SLOT_KEY = ["bucket", "bit"]


def _draw_requests(store: Store) -> DataFrame:
    """Return each quiz request with its filter conditions in ``names``, as ``field:value``, most selective first."""
    quiz_filter = F.col("quiz_filter")
    allowed_values = {"track_type": TRACK_TYPES, "popularity": POPULARITY_LEVELS}
    conditions = F.array(
        *[
            make_set_name(field, F.nullif(F.lower(quiz_filter[field]), F.lit("")))
            for field in ("artist", "genre", "lang")
        ],
        *[
            make_set_name(
                field, F.when(quiz_filter[field].isin(values), quiz_filter[field])
            )
            for field, values in allowed_values.items()
        ],
        make_set_name("min_year", F.nullifzero(quiz_filter["min_year"]).cast("string")),
        F.lit(PLAYABLE_CONDITION),
    )
    requests = distinct_requests(
        store.read("request_log"), ["quiz_draw"], ["user_id", "quiz_filter"]
    )
    return requests.select(
        "request_id", "user_id", F.array_compact(conditions).alias("names")
    )


def _playable_tracks(store: Store) -> DataFrame:
    """Return tracks that have an audio file, with their bitmap position and ``traits`` as ``field:value`` strings.

    Tracks are numbered in main artist order so that each artist's tracks span few buckets.
    """
    listens = F.col("track_listens")
    instrumental = F.col("instrumental")
    spoken = F.col("spoken")
    popularity = F.when(listens >= HIGH_LISTENS_THRESHOLD, "high").when(
        listens >= MEDIUM_LISTENS_THRESHOLD, "medium"
    )
    type_conditions = dict(
        zip(TRACK_TYPES, (instrumental, spoken, ~instrumental & ~spoken))
    )
    traits = F.array(
        make_set_name("genre", F.lower("track_genre_top")),
        make_set_name("lang", F.lower("track_language_code")),
        *[
            make_set_name("track_type", F.when(condition, track_type))
            for track_type, condition in type_conditions.items()
        ],
        make_set_name("popularity", popularity.when(listens.isNotNull(), "low")),
        make_set_name("min_year", F.year("track_date_recorded").cast("string")),
        F.lit(PLAYABLE_CONDITION),
    )
    audio_flags = store.read("track_audio").select(
        "track_id",
        (number("instrumentalness") >= TYPE_THRESHOLD).alias("instrumental"),
        (number("speechiness") >= TYPE_THRESHOLD).alias("spoken"),
    )
    playable = (
        store.read("tracks")
        .filter(F.col("track_file") != "")
        .join(audio_flags, "track_id", "left")
    )
    track_traits = playable.select(
        "track_id", "track_artist_id", F.array_compact(traits).alias("traits")
    )
    numbered = serial_numbers(
        track_traits, ["track_artist_id", "track_id"], "number", start=0
    )
    return materialize(
        with_slots(numbered.drop("track_artist_id"), "number"), as_table=True
    )


def _parse_condition_names(df: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Split the distinct ``field:value`` names in ``name_col`` into ``field`` and ``value_col`` columns."""
    field, value = (F.split(name_col, ":", 2)[index] for index in (0, 1))
    return (
        df.select(name_col)
        .distinct()
        .select(name_col, field.alias("field"), value.alias(value_col))
    )


def condition_sets(store: Store, tracks: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a bitmap of playable tracks for each condition as the union of its matching trait or artist sets."""
    trait_bitmaps = materialize(
        build_bitmaps(tracks.select(F.explode("traits").alias("name"), *SLOT_KEY)),
        as_table=True,
    )
    traits = _parse_condition_names(
        trait_bitmaps.withColumnRenamed("name", "part"), "part", "text"
    )
    conditions = _parse_condition_names(
        requests.select(F.explode("names").alias("name")), "name", "pattern"
    )
    artists = (
        store.read("artists")
        .select(
            "artist_id", make_set_name("artist", F.lower("artist_name")).alias("part")
        )
        .dropna()
    )

    field = F.col("field")
    is_pattern_field = F.col("field").isin("artist", "genre", "lang")
    texts = stack(
        [
            traits.filter(is_pattern_field),
            _parse_condition_names(artists, "part", "text"),
        ]
    )
    pattern_matches = match_patterns(
        conditions.filter(is_pattern_field), texts, ["field"]
    )
    pattern_matches = pattern_matches.filter(
        (field != "lang") | matches("text", "pattern", from_start=True)
    )
    pattern_matches = materialize(
        pattern_matches.select(make_set_name(field, "pattern").alias("name"), "part"),
        as_table=True,
    )

    # Safe to collect: there is at most one row per calendar year.
    years = [
        int(year)
        for (year,) in traits.filter(field == "min_year").select("text").collect()
    ]
    eligible_years = F.filter(
        nested_literal(years, "array<int>"),
        lambda year: year >= F.col("pattern").try_cast("bigint"),
    )
    year_matches = conditions.filter(field == "min_year").select(
        "name", F.explode(eligible_years).alias("year")
    )
    exact_matches = conditions.filter(~is_pattern_field & (field != "min_year")).select(
        "name", F.col("name").alias("part")
    )
    match_dfs = [
        pattern_matches,
        exact_matches,
        year_matches.select(
            "name",
            make_set_name("min_year", F.col("year").cast("string")).alias("part"),
        ),
    ]

    credits = (
        store.read("artist_album_track")
        .join(artists, "artist_id")
        .join(tracks, "track_id")
    )
    artist_bitmaps = unions_of_small_sets(
        credits.select(F.col("part").alias("name"), *SLOT_KEY), pattern_matches
    )
    return stack([unions(trait_bitmaps, stack(match_dfs)), artist_bitmaps])


def quiz_filter_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the playable tracks that match all filter conditions of each quiz request.

    Genre and artist use substring matching and language uses prefix matching, all case-insensitive. A track
    with no value for a filtered field does not match.
    """
    store = Store(spark, data_dir, store_dir)
    requests = materialize(_draw_requests(store))
    filters = Intersections(
        requests, condition_sets(store, _playable_tracks(store), requests)
    )
    match_counts = (
        filters.sizes().groupBy("names").agg(F.sum("members").alias("matches"))
    )
    requests_with_counts = requests.join(
        allow_skew_join(match_counts, ["names"]), "names", "left"
    )
    return requests_with_counts.select("request_id", "matches").fillna(0, "matches")


def _seeds(store: Store, requests: DataFrame) -> DataFrame:
    """Return each requesting user's first favourite tracks or, if there are none, their lowest liked track IDs."""
    users = store.read("accounts").join(
        requests.select("user_id").distinct(), "user_id"
    )
    favorites = users.select(
        "user_id", F.slice(id_list("favorite_tracks"), 1, MAX_SEED_TRACKS).alias("ids")
    )
    liked = track_states(
        store, among=favorites.filter(F.size("ids") == 0).select("user_id")
    ).filter("liked")
    fallback_seeds = top_per_group(
        liked.select("user_id", "track_id"), ["user_id"], ["track_id"], MAX_SEED_TRACKS
    )
    return stack(
        [
            favorites.select("user_id", F.explode("ids").alias("track_id")),
            fallback_seeds.drop("place"),
        ]
    )


def _random_tracks(
    store: Store, tracks: DataFrame, requests: DataFrame
) -> tuple[Intersections, DataFrame]:
    """Sample ``TRACKS_PER_QUIZ`` matching tracks (tier 2) and as many unfiltered playable tracks (tier 3) per request.

    No oversampling is needed. A fallback tier is used only when the preceding tiers cannot fill a quiz, and even if
    its sample duplicates all of their tracks, enough distinct tracks remain to cover the shortfall.
    """
    unfiltered_requests = requests.withColumn("names", F.lit([PLAYABLE_CONDITION]))
    tiered_requests = stack(
        [
            requests.withColumn("tier", F.lit(2)),
            unfiltered_requests.withColumn("tier", F.lit(3)),
        ]
    )
    filters = Intersections(tiered_requests, condition_sets(store, tracks, requests))
    bucket_sizes = filters.sizes().withColumnRenamed("bucket", "part")
    samples = draw_from_pools(
        tiered_requests, bucket_sizes, "request_id", ["names"], TRACKS_PER_QUIZ
    ).withColumnRenamed("part", "bucket")
    return filters, filters.members_at(samples).join(tracks, SLOT_KEY).select(
        "request_id", "track_id", "tier"
    )


def personal_quizzes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sample ten playable tracks for each quiz request and assign a random play order.

    Recommended tracks that match the filter take priority (tier 1), then any matching tracks (tier 2), then any
    playable tracks (tier 3). Sampling within a tier is uniform, independent per request, and deterministic.
    """
    store = Store(spark, data_dir, store_dir)
    requests = materialize(_draw_requests(store))
    tracks = _playable_tracks(store)
    (filters, sampled), recommended = run_in_parallel(
        spark,
        [
            lambda: _random_tracks(store, tracks, requests),
            lambda: materialize(
                tracks_near_seeds(
                    store, _seeds(store, requests), MAX_RECOMMENDED_TRACKS
                )
            ),
        ],
    )
    request_recommendations = requests.join(
        recommended.join(tracks, "track_id").select("user_id", "track_id", *SLOT_KEY),
        "user_id",
    )
    matching_recommendations = filters.holding(request_recommendations).selectExpr(
        "request_id", "track_id", "1 AS tier"
    )
    candidates = stack([matching_recommendations, sampled]).repartition("request_id")
    deduplicated = candidates.groupBy("request_id", "track_id").agg(
        F.min("tier").cast("bigint").alias("tier")
    )
    sort_keys = ["tier", random_key("quiz", "request_id", "track_id")]
    selected = top_per_group(
        deduplicated, ["request_id"], sort_keys, TRACKS_PER_QUIZ, "slot"
    )
    shuffled = number_rows(
        selected,
        ["request_id"],
        [random_key("play", "request_id", "slot")],
        "play_order",
        hot=False,
    )
    return shuffled.select("request_id", "slot", "tier", "track_id", "play_order")
