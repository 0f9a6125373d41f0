"""Reference implementations of histograms, correspondence analysis and PCA."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np

from tests.plain.reading import data_rows, integer, number, trim

AUDIO_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "speechiness",
    "tempo",
]


def _histogram(values, num_bins, margin, unit_divisor, suffix):
    if not values:
        return
    low, high = Fraction(min(values)), Fraction(max(values))
    low, high = (low - margin, high + margin) if low == high else (low, high)
    counts = Counter(
        min(num_bins, 1 + num_bins * (value - low) // (high - low)) for value in values
    )
    for bin_no in range(1, num_bins + 1):
        yield {
            "bin": bin_no,
            "track_count": counts[bin_no],
            f"low_{suffix}": float(low + (high - low) * (bin_no - 1) / num_bins)
            / unit_divisor,
            f"high_{suffix}": float(low + (high - low) * bin_no / num_bins)
            / unit_divisor,
            f"mean_{suffix}": sum(values) / len(values) / unit_divisor,
        }


def _parse_duration_parts(row):
    return [integer(part) for part in (row["track_duration"] or "").split(":")]


def duration_histogram(tables):
    duration_parts = [
        [*_parse_duration_parts(row), 0][:2]
        for row in data_rows(tables, "raw_tracks.csv")
    ]
    durations = [
        parts[0] * 60 + parts[1] for parts in duration_parts if None not in parts
    ]
    return _histogram(
        [seconds for seconds in durations if seconds <= 480], 15, 30, 60, "minutes"
    )


def title_length_histogram(tables):
    titles = [
        row["track_title"]
        for row in data_rows(tables, "raw_tracks.csv")
        if trim(row["track_title"])
    ]
    return _histogram(
        [len(re.sub("<[^<>]*>", "", title)) for title in titles],
        30,
        Fraction(1, 2),
        1,
        "length",
    )


def _build_class_table(tables):
    rows = [
        (_parse_duration_parts(row), number(row["track_listens"]))
        for row in data_rows(tables, "raw_tracks.csv")
    ]
    rows = [row for row in rows if row[1] is not None]
    crosstab = np.zeros((4, 4), dtype=int)
    quartiles = (
        np.quantile([listens for _, listens in rows], [0.25, 0.5, 0.75]) if rows else []
    )
    for parts, listens in rows:
        if (
            len(parts) == 2
            and None not in parts
            and 1 <= parts[0] * 60 + parts[1] <= 600
        ):
            crosstab[
                sum(parts[0] * 60 + parts[1] > edge for edge in (150, 210, 270)),
                sum(quartiles < listens),
            ] += 1
    return crosstab


def duration_listens_crosstab(tables):
    for (duration, listens), count in np.ndenumerate(_build_class_table(tables)):
        yield dict(
            duration_class=duration + 1,
            listens_class=listens + 1,
            track_count=int(count),
        )


def duration_listens_correspondence(tables):
    """Run a correspondence analysis of duration classes against listen-count classes.

    The axes are the eigenvectors of the weighted covariance of the centered row profiles.
    Column coordinates are derived with the transition formula.
    """
    crosstab = _build_class_table(tables)
    if not crosstab.any():
        return
    observed = crosstab[crosstab.any(axis=1)][:, crosstab.any(axis=0)]
    row_mass = observed.sum(axis=1) / observed.sum()
    column_mass = observed.sum(axis=0) / observed.sum()
    profiles = (observed / observed.sum(axis=1, keepdims=True) - column_mass) / np.sqrt(
        column_mass
    )
    inertias, eigenvectors = np.linalg.eigh(profiles.T @ (profiles * row_mass[:, None]))
    row_coords = np.zeros((len(observed), 2))
    column_coords = np.zeros((len(observed.T), 2))
    for axis, (inertia, eigenvector) in enumerate(
        list(zip(inertias, eigenvectors.T))[:-3:-1]
    ):
        if inertia >= 1e-12:
            projections = profiles @ eigenvector
            row_coords[:, axis] = projections * np.sign(
                projections[np.abs(projections).round(9).argmax()]
            )
            column_coords[:, axis] = (
                (observed / observed.sum(axis=0)).T
                @ row_coords[:, axis]
                / np.sqrt(inertia)
            )
    for variable, totals, coords in [
        ("duration", crosstab.sum(axis=1), row_coords),
        ("listens", crosstab.sum(axis=0), column_coords),
    ]:
        for index, (axis1, axis2) in zip(
            np.flatnonzero(totals).tolist(), coords.tolist()
        ):
            yield dict(
                variable=variable,
                class_no=index + 1,
                track_count=int(totals[index]),
                axis1=axis1,
                axis2=axis2,
            )


def complete_rows(rows, features):
    parsed_rows = [[number(row[name]) for name in features] for row in rows]
    return np.array([values for values in parsed_rows if None not in values]).reshape(
        -1, len(features)
    )


def _components(rows, features, num_components):
    data = complete_rows(rows, features)
    if len(data) == 0 or not np.ptp(data, axis=0).any():
        return
    standardized = (data - data.mean(axis=0)) / np.where(
        np.ptp(data, axis=0) > 0, data.std(axis=0), np.inf
    )
    _, singular_values, axes = np.linalg.svd(standardized, full_matrices=False)
    for index, axis in enumerate(axes[:num_components]):
        ratio = float(singular_values[index] ** 2 / (singular_values**2).sum())
        for feature, loading in zip(
            features, (axis * np.sign(axis[np.abs(axis).round(9).argmax()])).tolist()
        ):
            yield dict(
                component=index + 1,
                feature=feature,
                loading=loading,
                explained_ratio=ratio,
                rows_used=len(data),
            )


def audio_pca(tables):
    return _components(tables["track_audio"], AUDIO_FEATURES, 6)


def popularity_pca(tables):
    return _components(
        data_rows(tables, "raw_tracks.csv"),
        ["track_listens", "track_favorites", "track_interest"],
        2,
    )


def statistics_report(tables):
    tracks = tables["tracks"]
    albums = tables["albums"]
    audio = tables["track_audio"]
    raw_tracks = data_rows(tables, "raw_tracks.csv")
    with_duration = [row for row in tracks if row["track_duration"] is not None]
    q1, q3 = np.quantile(
        [row["track_duration"] for row in with_duration] or [0], [0.25, 0.75]
    )
    inliers = [
        row
        for row in with_duration
        if q1 - 1.5 * (q3 - q1) <= row["track_duration"] <= q3 + 1.5 * (q3 - q1)
    ]
    with_valid_date = [
        row
        for row in tracks
        if row["track_date_recorded"] and row["track_date_recorded"].year > 1900
    ]
    charts = {
        "duration_boxplot": (
            tracks,
            sum(row["track_genre_top"] is not None for row in inliers),
        ),
        "genre_decades": (
            tracks,
            sum(row["track_genre_top"] is not None for row in with_valid_date),
        ),
        "tracks_per_year": (
            albums,
            sum(
                None not in (row["album_date_released"], row["album_tracks"])
                for row in albums
            ),
        ),
        "audio_components": (audio, len(complete_rows(audio, AUDIO_FEATURES))),
        "duration_histogram": (
            raw_tracks,
            sum(row["track_count"] for row in duration_histogram(tables)),
        ),
        "title_lengths": (
            raw_tracks,
            sum(row["track_count"] for row in title_length_histogram(tables)),
        ),
        "correspondence": (raw_tracks, int(_build_class_table(tables).sum())),
    }
    return [
        dict(chart=chart, rows_read=len(source), rows_used=used)
        for chart, (source, used) in charts.items()
    ]
