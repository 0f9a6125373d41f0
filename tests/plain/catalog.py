"""Reference implementations of the catalog views and keyword extraction."""

import re

from tests.plain.reading import index_by_id, distinct, ids, items, keywords, titles

LABEL_COLUMNS = {
    "track": "track_title",
    "artist": "artist_name",
    "genre": "genre_title",
}


def user_features(tables):
    for row in tables["accounts"]:
        yield row | {
            f"{kind}_ids": ids(row[f"favorite_{kind}s"]) for kind in LABEL_COLUMNS
        } | {
            "has_favorites": any(
                row[f"favorite_{kind}s"] is not None for kind in LABEL_COLUMNS
            ),
            "genre_titles": titles(row["user_favorite_genre"]),
            "languages": items(row["user_favorite_language"]),
            "hours": items(row["user_favorite_hour"]),
        }


def resolve_favorites(tables):
    lookups = {
        kind: index_by_id(tables[f"{kind}s"], f"{kind}_id") for kind in LABEL_COLUMNS
    }
    for row in user_features(tables):
        for kind, label in LABEL_COLUMNS.items():
            valid_ids = [
                key
                for key in distinct(row[f"{kind}_ids"])
                if lookups[kind].get(key, {}).get(label) is not None
            ]
            row |= {
                f"{kind}_ids": valid_ids,
                f"{label}s": (
                    ", ".join(lookups[kind][key][label] for key in valid_ids)
                    if valid_ids
                    else None
                ),
            }
        if row["has_favorites"]:
            yield row


def extract_album_keywords(tables):
    for row in tables["albums"]:
        names = re.findall(
            r"\b[A-Z][a-z]+(?:\s+[A-Z][A-Za-z]+)*\b", row["album_information"] or ""
        )
        yield row | {
            "keynames": distinct(names) or None,
            "keynouns": keywords(row["album_information"]) or None,
        }
