"""Load questionnaire users and the listener panel used for recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions import answers
from tracklake.functions.lists import list_items, semicolon_list
from tracklake.functions.text import empty_to_null, trimmed_or_null
from tracklake.functions.values import convert_columns, integer
from tracklake.operators.keyed import next_free_id
from tracklake.operators.ordering import serial_numbers
from tracklake.plans.ingest.loading import (
    USER_ACTIVITY_TABLES,
    LoadResult,
    Tables,
    get_applied_rows,
    decide_inserts,
    reject_without_id,
    run_loader,
)
from tracklake.session import materialize
from tracklake.sources.extract_layout import (
    LISTENERS,
    QUESTIONNAIRE,
    QUESTIONNAIRE_COLUMNS,
)
from tracklake.sources.extracts import FILE_ORDER, Extracts
from tracklake.sources.store import Store

PREFERENCE_LISTS = ["platforms", "hours", "languages"]
# Maps each preference to its column in the accounts table.
PREFERENCE_COLUMNS = {
    "platforms": "user_favorite_platforms",
    "hours": "user_favorite_hour",
    "languages": "user_favorite_language",
    "job": "user_job",
}


def _profile_columns() -> list[Column]:
    habit_columns = [
        trimmed_or_null("discovers_artists_regularly"),
        trimmed_or_null("discovers_styles_regularly"),
    ]
    return [
        answers.lowest_age("age_group").alias("user_age"),
        answers.daily_minutes("daily_time").alias("user_listening_duration"),
        answers.preferred_minutes("preferred_duration").alias("user_average_duration"),
        answers.has_no_opinion("preferred_duration").alias("no_preference"),
        trimmed_or_null("location").alias("user_location"),
        trimmed_or_null("gender").alias("user_gender"),
        trimmed_or_null("professional_status").alias("user_status"),
        trimmed_or_null("styles").alias("user_favorite_genre"),
        empty_to_null(F.concat_ws(", ", *habit_columns)).alias("user_tags"),
    ]


def _preferences() -> list[Column]:
    return [
        answers.platform_names("platforms", "use_platforms").alias("platforms"),
        answers.listening_hours("listening_slots").alias("hours"),
        answers.language_codes("preferred_languages").alias("languages"),
        answers.job_sector("professional_sector").alias("job"),
    ]


def new_users(extracts: Extracts, tables: Tables) -> LoadResult:
    responses_df = extracts.rows_by_position(QUESTIONNAIRE, QUESTIONNAIRE_COLUMNS)
    incoming_df = responses_df.select(
        *FILE_ORDER,
        *_profile_columns(),
        *_preferences(),
        F.lit(None).alias("rejection"),
    )
    respondents_df = tables("questionnaire_users")
    outcomes_df = decide_inserts(incoming_df, FILE_ORDER, respondents_df)
    # Deleted users' ids remain in the logs; reusing one would apply its logged requests to the new user.
    first_id = next_free_id(
        "user_id",
        tables("accounts"),
        respondents_df,
        *map(tables, USER_ACTIVITY_TABLES),
    )
    users_df = serial_numbers(
        get_applied_rows(outcomes_df, keep_origin=True), FILE_ORDER, "user_id", first_id
    )
    accounts_df = (
        users_df.withColumns(
            convert_columns(F.to_json, *PREFERENCE_LISTS)
            | {"user_year_created": F.current_date()}
        )
        .withColumnsRenamed(PREFERENCE_COLUMNS)
        .drop(*FILE_ORDER)
    )
    return LoadResult(
        outcomes_df,
        {
            "accounts": accounts_df,
            "questionnaire_users": users_df.select(*FILE_ORDER, "user_id"),
        },
    )


def listener_rows(extracts: Extracts) -> DataFrame:
    """Parse the listener file's data rows, casting integer columns and converting lists to arrays."""
    return extracts.rows(LISTENERS).select(
        *FILE_ORDER,
        *[
            integer(name).alias(name)
            for name in ("user_id", "user_age", "user_listening_duration")
        ],
        "user_average_duration",
        "user_status",
        "user_job",
        "user_gender",
        "user_tags",
        semicolon_list("user_favorite_genre").alias("genres"),
        list_items("user_favorite_hour").alias("hours"),
        list_items("user_favorite_languages").alias("languages"),
        list_items("user_favorite_platforms").alias("platforms"),
        list_items("listened_tracks").alias("listened_tracks"),
    )


def _load_full_panel(extracts: Extracts, _: Tables) -> LoadResult:
    is_incomplete = (
        F.col("user_age").isNull() | F.col("user_listening_duration").isNull()
    )
    incoming_df = reject_without_id(
        listener_rows(extracts), "user_id", F.when(is_incomplete, "bad_age_or_duration")
    )
    outcomes_df = decide_inserts(incoming_df, ["user_id"], existing=None)
    return LoadResult(outcomes_df, {"listener_panel": get_applied_rows(outcomes_df)})


def load_survey_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create an account for each questionnaire response and return the new users' typed profiles.

    ``questionnaire_users`` maps responses to user ids so that no response is loaded twice.
    """
    result = run_loader(
        Store(spark, data_dir, store_dir),
        "load_survey_users",
        [QUESTIONNAIRE],
        new_users,
    )
    users_df = result.tables["questionnaire_users"].join(result.decided, FILE_ORDER)
    return users_df.drop(*PREFERENCE_COLUMNS, "outcome")


def load_survey_preferences(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse platforms, listening hours, languages and job sector from each questionnaire response.

    Lists are stored as JSON strings in ``questionnaire_preferences`` and returned as arrays.
    """
    store = Store(spark, data_dir, store_dir)
    extracts = Extracts(store.read("extract_records"), QUESTIONNAIRE)
    responses_df = extracts.rows_by_position(QUESTIONNAIRE, QUESTIONNAIRE_COLUMNS)
    preferences_df = materialize(responses_df.select(*FILE_ORDER, *_preferences()))
    store.commit(
        {
            "questionnaire_preferences": preferences_df.withColumns(
                convert_columns(F.to_json, *PREFERENCE_LISTS)
            )
        }
    )
    return preferences_df


def load_listener_panel(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite ``listener_panel`` with each listener's first row that has an id, age and listening duration."""
    store = Store(spark, data_dir, store_dir)
    result = run_loader(
        store,
        "load_listener_panel",
        [LISTENERS],
        _load_full_panel,
        writer=lambda _, result: result.tables,
    )
    return result.tables["listener_panel"].drop("user_gender", "user_tags")
