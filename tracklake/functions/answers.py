"""Parse the listener questionnaire's free-text French answers into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.functions.lists import null_if_empty
from tracklake.functions.text import trimmed, trimmed_or_null
from tracklake.functions.values import regexp_extract_as

# Raw questionnaire answers and the canonical values the platform stores for them.
NO_OPINION = "ne se prononce pas"
NO_STREAMING_ANSWERS = ["non", "no", "non merci"]
DAY_PARTS = {"matin": "matin", "midi": "midi", "soir": "soir", "nuit": "nuit"}
ALL_DAY = "Toute la journee"
ANY_LANGUAGE_WORDS = ["non", "aucune", "toute langue"]
ANY_LANGUAGE = "Pas de pref"
LANGUAGE_CODES = {
    "français": "FR",
    "anglais": "EN",
    "georgienne": "GE",
    "malgash": "MG",
    "espagnol": "ES",
    "allemand": "DE",
    "italien": "IT",
    "indien": "IN",
    "arabe": "DZ",
}
JOB_ANSWERS = {NO_OPINION: "pas de pref", "autre": "other"}
JOB_SECTORS = {
    "secteur primaire": "Primaire",
    "secteur secondaire": "Secondaire",
    "secteur tertiaire": "Tertiaire",
}
OPEN_ENDED_MINUTES = {"moins de 1 minute 30": 0.75, "plus de 5 minutes": 5.0}


def _normalize_answer(answer: Column | str) -> Column:
    return F.lower(trimmed_or_null(answer))


def lowest_age(age_group: Column | str) -> Column:
    """Extract the lower bound of an age group such as ``18–24 ans``."""
    return regexp_extract_as(age_group, "([0-9]{1,3})", "bigint")


def daily_minutes(answer: Column | str) -> Column:
    """Parse a duration such as ``2h``, ``1h30`` or ``90 min`` into minutes."""
    duration_pattern = r"(?U)([0-9]{1,4})\s*[hH](?:[:hH\s]*([0-9]{1,4}))?"
    hours = regexp_extract_as(answer, duration_pattern, "bigint", 1)
    minutes = regexp_extract_as(answer, duration_pattern, "bigint", 2)
    return F.coalesce(
        hours * 60 + F.coalesce(minutes, F.lit(0)),
        regexp_extract_as(answer, "([0-9]{1,4})", "bigint"),
    )


def has_no_opinion(answer: Column | str) -> Column:
    return F.coalesce(F.lower(answer).contains(NO_OPINION), F.lit(False))


def preferred_minutes(answer: Column | str) -> Column:
    """Parse the preferred track length as the midpoint of ``de X à Y``, or a fixed value for open-ended ranges."""
    text = _normalize_answer(answer)
    duration_pattern = r"([0-9]+)\s*minutes?(?:\s*([0-9]+))?"
    range_pattern = rf"(?sU)\Ade \s*{duration_pattern}.*? à \s*{duration_pattern}"

    def parse_bound(group: int) -> Column:
        seconds = F.coalesce(
            regexp_extract_as(text, range_pattern, "double", group + 1), F.lit(0.0)
        )
        return regexp_extract_as(text, range_pattern, "double", group) + seconds / 60

    open_ended_cases = [
        F.when(text.contains(phrase), minutes)
        for phrase, minutes in OPEN_ENDED_MINUTES.items()
    ]
    return F.when(
        ~has_no_opinion(answer),
        F.coalesce(*open_ended_cases, (parse_bound(1) + parse_bound(3)) / 2),
    )


def platform_names(answer: Column | str, uses_platforms: Column | str) -> Column:
    """Extract platform names in order. Return null if none are listed or the respondent reports using none."""
    names = F.array_remove(
        F.transform(F.split(answer, r"(?iU)[/\\|,;\n]|\bet\b"), trimmed), ""
    )
    return F.when(
        _normalize_answer(uses_platforms).isin(NO_STREAMING_ANSWERS), None
    ).otherwise(null_if_empty(names))


def _extract_codes(text: Column, code_by_keyword: dict[str, str]) -> Column:
    """Map each delimited item to the code of its first matching keyword and return the sorted distinct codes."""

    def lookup_code(item: Column) -> Column:
        return F.coalesce(
            *[
                F.when(item.contains(keyword), code)
                for keyword, code in code_by_keyword.items()
            ]
        )

    matched_codes = F.array_compact(
        F.transform(F.split(text, "[;,/]| et "), lookup_code)
    )
    return null_if_empty(F.sort_array(F.array_distinct(matched_codes)))


def listening_hours(answer: Column | str) -> Column:
    text = _normalize_answer(answer)
    is_all_day = text.contains("toute") & text.contains("journee")
    return F.when(is_all_day, F.lit([ALL_DAY])).otherwise(
        _extract_codes(text, DAY_PARTS)
    )


def language_codes(answer: Column | str) -> Column:
    text = _normalize_answer(answer)
    has_no_preference = text.rlike("|".join(ANY_LANGUAGE_WORDS))
    return F.when(has_no_preference, F.lit([ANY_LANGUAGE])).otherwise(
        _extract_codes(text, LANGUAGE_CODES)
    )


def job_sector(answer: Column | str) -> Column:
    """Map a known sector to its short label. Other answers are returned trimmed and lowercased."""
    text = _normalize_answer(answer)
    exact_matches = [
        F.when(text == phrase, label) for phrase, label in JOB_ANSWERS.items()
    ]
    prefix_matches = [
        F.when(text.startswith(prefix), label) for prefix, label in JOB_SECTORS.items()
    ]
    return F.coalesce(*exact_matches, *prefix_matches, text)
