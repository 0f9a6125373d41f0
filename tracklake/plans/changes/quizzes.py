"""Build saved listening quizzes from the create, score and delete requests in the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.text import empty_to_null
from tracklake.operators.keyed import flag_existing_keys, allow_skew_join
from tracklake.operators.ordering import last_per_group, number_rows
from tracklake.plans.catalog.relations import get_artist_names_by
from tracklake.plans.changes.ledger import (
    REQUEST_DECISIONS_TABLE,
    check_not_already_applied,
)
from tracklake.session import materialize
from tracklake.sources.requests import REQUEST_ORDER, distinct_requests
from tracklake.sources.store import Store

QUIZ_KEY = ["quiz_id"]
REQUEST_KINDS = ["quiz_create", "quiz_score", "quiz_delete"]
ARGUMENTS = [*QUIZ_KEY, "user_id", "list_name", "difficulty", "track_ids", "score"]
QUIZ_COLUMNS = [
    *QUIZ_KEY,
    "user_id",
    "difficulty",
    "total_tracks",
    "score",
    "quiz_name",
    "created_at",
]
# Audio files under this folder are served from the file host; other paths are used unchanged.
HOSTED_FOLDER = "music/"
FILE_HOST = "https://files.example/"
UNKNOWN_ARTIST = "Artiste inconnu"


def _is(kind: str) -> Column:
    return F.col("request_kind") == f"quiz_{kind}"


def with_flaws(requests: DataFrame, store: Store) -> DataFrame:
    """Add ``flaw`` to each quiz request: any validation error independent of earlier requests."""
    requested_tracks = requests.filter(_is("create")).select(
        "request_id", F.explode("track_ids").alias("track_id")
    )
    unknown_track_requests = (
        requested_tracks.join(store.read("tracks"), "track_id", "left_anti")
        .select("request_id")
        .distinct()
    )
    flagged = flag_existing_keys(
        requests, unknown_track_requests, ["request_id"], "has_stray"
    )
    create_error = (
        F.when(~F.col("has_user"), "unknown_user")
        .when(
            F.greatest(*map(F.isnull, ("list_name", "difficulty", "track_ids"))),
            "incomplete",
        )
        .when(F.col("has_stray"), "unknown_track")
        .when(F.array_distinct("track_ids") != F.col("track_ids"), "repeated_track")
    )
    validation_error = (
        F.when(F.col("quiz_id").isNull(), "no_quiz_id")
        .when(_is("create"), create_error)
        .when(_is("score") & F.col("score").isNull(), "incomplete")
    )
    flagged = flag_existing_keys(
        flagged, store.read("accounts"), ["user_id"], "has_user"
    )
    return flagged.select(*requests.columns, validation_error.alias("flaw"))


def timing_rejection_reason(log_position: Column) -> Column:
    """Return any rejection reason for ``log_position``, given the quiz's creation (``made``) and deletion (``ended``)."""
    return (
        F.when(F.col("made").isNull() | (log_position < F.col("made")), "unknown_quiz")
        .when(log_position > F.col("ended"), "deleted_quiz")
        .when(_is("create") & (log_position > F.col("made")), "quiz_exists")
    )


def decide_quiz_requests(store: Store) -> DataFrame:
    """Return each quiz request with its rejection ``reason``, if any, and whether its quiz is eventually ``deleted``."""
    requests = distinct_requests(store.read("request_log"), REQUEST_KINDS, ARGUMENTS)
    validated = materialize(with_flaws(requests, store))
    log_position = F.struct(*REQUEST_ORDER)
    valid_requests = validated.filter(F.col("flaw").isNull())
    first_creations = (
        valid_requests.filter(_is("create"))
        .groupBy(*QUIZ_KEY)
        .agg(F.min(log_position).alias("made"))
    )
    deletions = (
        valid_requests.filter(_is("delete"))
        .join(allow_skew_join(first_creations, QUIZ_KEY), QUIZ_KEY)
        .filter(log_position > F.col("made"))
    )
    lifetimes = first_creations.join(
        deletions.groupBy(*QUIZ_KEY).agg(F.min(log_position).alias("ended")),
        QUIZ_KEY,
        "left",
    )
    reason = F.coalesce("flaw", timing_rejection_reason(log_position))
    is_deleted = F.col("ended").isNotNull()
    with_lifetimes = validated.join(
        allow_skew_join(lifetimes, QUIZ_KEY), QUIZ_KEY, "left"
    )
    return with_lifetimes.select(
        *requests.columns, reason.alias("reason"), is_deleted.alias("deleted")
    )


def _filter_active_quiz_requests(decisions: DataFrame, kind: str) -> DataFrame:
    """Return the accepted requests of the given kind for quizzes that have not been deleted."""
    return decisions.filter(_is(kind) & F.col("reason").isNull() & ~F.col("deleted"))


def _quiz_tracks(decisions: DataFrame) -> DataFrame:
    return explode_quiz_tracks(_filter_active_quiz_requests(decisions, "create"))


def explode_quiz_tracks(create_requests: DataFrame) -> DataFrame:
    exploded = create_requests.select(
        *QUIZ_KEY, F.posexplode("track_ids").alias("index", "track_id")
    )
    return exploded.select(
        *QUIZ_KEY, (F.col("index") + 1).cast("bigint").alias("track_order"), "track_id"
    )


def quiz_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each user's saved quizzes, ranked newest first, with their latest scores.

    A quiz is created by its first valid create request, and deletion is permanent. Writes ``quizzes``,
    ``quiz_tracks`` and ``rejected_quiz_requests``.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(store, "quiz_history", REQUEST_DECISIONS_TABLE)
    decisions = materialize(decide_quiz_requests(store))
    latest_scores = last_per_group(
        _filter_active_quiz_requests(decisions, "score"), QUIZ_KEY, REQUEST_ORDER
    ).select(*QUIZ_KEY, "score")
    quizzes = (
        _filter_active_quiz_requests(decisions, "create")
        .drop("score")
        .join(latest_scores, QUIZ_KEY, "left")
        .select(
            *QUIZ_KEY,
            "user_id",
            "difficulty",
            F.size("track_ids").cast("bigint").alias("total_tracks"),
            F.coalesce("score", F.lit(0)).alias("score"),
            F.col("list_name").alias("quiz_name"),
            F.col("requested_at").alias("created_at"),
        )
    )
    rejected = decisions.dropna(subset="reason").drop("deleted")
    store.commit(
        {
            "quizzes": quizzes,
            "quiz_tracks": _quiz_tracks(decisions),
            "rejected_quiz_requests": rejected,
        }
    )
    return number_rows(
        store.read("quizzes"), ["user_id"], [F.desc("created_at"), "quiz_id"]
    ).select(
        *QUIZ_KEY,
        "user_id",
        "place",
        "difficulty",
        "total_tracks",
        "score",
        "quiz_name",
        "created_at",
    )


def quiz_track_sheets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    file_host: str = FILE_HOST,
) -> DataFrame:
    """Return the tracks of every saved quiz with their playback order, playable URL and artist names."""
    store = Store(spark, data_dir, store_dir)
    path = F.col("track_file")
    url = F.when(
        path.startswith(HOSTED_FOLDER), F.concat(F.lit(file_host), path)
    ).otherwise(path)
    artist_names = F.coalesce(empty_to_null("artist_names"), F.lit(UNKNOWN_ARTIST))
    return (
        _quiz_tracks(decide_quiz_requests(store))
        .join(store.read("tracks"), "track_id")
        .join(
            allow_skew_join(get_artist_names_by(store, "track_id"), ["track_id"]),
            "track_id",
            "left",
        )
        .select(
            *QUIZ_KEY,
            "track_order",
            "track_id",
            "track_title",
            url.alias("url"),
            artist_names.alias("artist_names"),
        )
    )
