"""Join search patterns to texts without a cross join.

A text matches a pattern if it contains it, where ``%`` matches any sequence of characters and ``_`` exactly one.
Every literal substring of the pattern must therefore occur in the text. Each pattern is indexed by its *anchor*, the
literal n-gram that is least frequent in the texts. An equi-join on the anchor finds candidate texts, and only those are
checked against the full pattern. Callers must lowercase both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import as_column
from tracklake.functions.values import nested_literal
from tracklake.operators.keyed import stack, anti_join
from tracklake.operators.ordering import (
    Order,
    first_per_group,
    serial_numbers,
    top_per_group,
)
from tracklake.session import (
    MAX_GROUP_ROWS,
    prepare_lookup,
    broadcast_if_small,
    run_in_parallel,
    materialize,
    materialize_with_metrics,
    repartition_across_cores,
)

# Anchor widths in bytes. Each pattern uses the largest that fits, or 0 if it has no literal characters.
ANCHOR_WIDTHS = [0, 1, 2, 3, 5, 8]
_RARITY_SAMPLE_FRACTION = 0.05
_BAND_GROWTH_FACTOR = 8


def matches(
    text: Column | str, pattern: Column | str, from_start: bool = False
) -> Column:
    """Return whether ``text`` contains ``pattern``, or starts with it if ``from_start`` is set."""
    pattern = as_column(pattern)
    return _matches_compiled(
        as_column(text), _compile_pattern(pattern, from_start), from_start
    )


def _compile_pattern(pattern: Column, from_start: bool) -> Column:
    """Return a struct with the pattern's literal prefix and suffix, plus its regex if it has wildcards."""
    normalized = F.translate(pattern, "_", "%")
    return F.struct(
        F.substring_index(normalized, "%", 1).alias("head"),
        F.substring_index(normalized, "%", -1).alias("tail"),
        F.when(normalized.contains("%"), _pattern_to_regex(pattern, from_start)).alias(
            "regex"
        ),
    )


def _matches_compiled(text: Column, compiled: Column, from_start: bool) -> Column:
    # Spark recompiles the regex for each row, so run the cheap checks first.
    has_head = (
        text.startswith(compiled["head"])
        if from_start
        else text.contains(compiled["head"])
    )
    regex = compiled["regex"]
    return has_head & (
        regex.isNull() | (text.contains(compiled["tail"]) & F.regexp_like(text, regex))
    )


def _pattern_to_regex(pattern: Column, from_start: bool) -> Column:
    """Convert a pattern to a regex, wrapping each ``%``-delimited segment in an atomic group to prevent backtracking."""
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    body = F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(")(?>.*?"))
    prefix = r"(?s)\A(?>" if from_start else r"(?s)\A(?>.*?"
    return F.concat(F.lit(prefix), body, F.lit(")"))


def _stretches(df: DataFrame, text_col: str, widths: Column) -> DataFrame:
    """Explode ``text_col`` into byte n-grams of each width: one ``_anchor`` per position ``_at`` in ``_bytes``."""
    with_widths = df.withColumn("_bytes", F.col(text_col).cast("binary")).withColumn(
        "_width", F.explode(widths)
    )
    width = F.col("_width")
    last_start = F.when(width == 0, 1).otherwise(F.length("_bytes") - width + 1)
    with_positions = with_widths.filter(last_start >= 1).withColumn(
        "_at", F.explode(F.sequence(F.lit(1), last_start))
    )
    return with_positions.withColumn(
        "_anchor", F.substring("_bytes", F.col("_at"), width)
    )


def _possible_anchors(patterns: DataFrame, keys: Sequence[str]) -> DataFrame:
    segments = F.split("pattern", "[%_]")
    max_length = F.array_max(F.transform(segments, F.octet_length))
    anchor_widths = F.slice(
        F.filter(F.lit(ANCHOR_WIDTHS), lambda width: width <= max_length), -1, 1
    )
    literals = patterns.select(
        *keys,
        "pattern",
        anchor_widths.alias("_widths"),
        F.explode(segments).alias("_piece"),
    )
    ngrams = _stretches(literals, "_piece", F.col("_widths"))
    return ngrams.select(
        *keys, "pattern", "_width", F.xxhash64("_anchor").alias("_code")
    ).distinct()


class _PatternMatcher:
    """Matches patterns, indexed by their ``anchors``, against materialized ``texts``."""

    def __init__(self, patterns: DataFrame, texts: DataFrame, keys: Sequence[str] = ()):
        (candidates, anchor_metrics), (self.texts, text_metrics) = run_in_parallel(
            texts.sparkSession,
            [
                lambda: materialize_with_metrics(
                    _possible_anchors(patterns, keys), widths=F.collect_set("_width")
                ),
                lambda: materialize_with_metrics(repartition_across_cores(texts)),
            ],
        )
        self.text_count = text_metrics["rows"]
        self._widths = nested_literal(sorted(anchor_metrics["widths"]), "array<int>")
        self._code = join_keys = [*keys, "_code"]

        # Any anchor finds all matches, so estimating frequencies from a sample is sufficient.
        anchor_keys = broadcast_if_small(
            candidates.select(*join_keys), anchor_metrics["rows"] * 32 * len(join_keys)
        )
        occurrences = (
            self._coded(self.texts.sample(_RARITY_SAMPLE_FRACTION, seed=0))
            .select(*join_keys)
            .join(anchor_keys, join_keys, "left_semi")
        )
        frequencies = candidates.join(
            occurrences.groupBy(*join_keys).count(), join_keys, "left"
        )
        rarest_anchors = first_per_group(
            frequencies, [*keys, "pattern"], [F.asc_nulls_first("count"), "_code"]
        )
        compiled = _compile_pattern(F.col("pattern"), from_start=False).alias("_test")
        self.anchors = prepare_lookup(
            rarest_anchors.select(*join_keys, "pattern", compiled)
        )

    def _coded(self, texts: DataFrame) -> DataFrame:
        return _stretches(texts, "text", self._widths).withColumn(
            "_code", F.xxhash64("_anchor")
        )

    def join(self, anchors: DataFrame, texts: DataFrame) -> DataFrame:
        prefix_bytes = F.substring("_bytes", 1, F.col("_at") + F.col("_width") - 2)
        is_first_occurrence = (F.col("_at") == 1) | ~F.contains(prefix_bytes, "_anchor")
        is_match = _matches_compiled(F.col("text"), F.col("_test"), from_start=False)
        matches = (
            self._coded(texts)
            .join(anchors, self._code)
            .filter(is_first_occurrence & is_match)
        )
        return matches.select("pattern", *self.texts.columns)


def match_patterns(
    patterns: DataFrame, texts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each row of ``texts`` once per distinct ``pattern`` that its ``text`` matches. Nulls never match.

    ``keys`` are additional equi-join keys between patterns and texts.
    """
    matcher = _PatternMatcher(patterns, texts, keys)
    return matcher.join(matcher.anchors, matcher.texts)


def leading_matches(
    patterns: DataFrame, texts: DataFrame, order: Order, item_col: str, limit: int
) -> DataFrame:
    """Return a subset of ``match_patterns`` that includes all rows for each pattern's top ``limit`` items in ``order``.

    Texts are scanned in that order, in rank bands that grow eightfold. A pattern is pruned once it has matched more
    than ``limit`` distinct values of ``item_col``, so unselective patterns skip most of the texts.
    """
    matcher = _PatternMatcher(patterns, texts)
    band_start = 0
    band_end = MAX_GROUP_ROWS.of(texts.sparkSession)
    if matcher.text_count <= band_end:
        return matcher.join(matcher.anchors, matcher.texts)
    ranked = serial_numbers(matcher.texts, order, "_rank", start=0)
    anchors = matcher.anchors
    band_matches = []
    while band_end < matcher.text_count:
        band_matches.append(
            materialize(
                matcher.join(
                    anchors,
                    ranked.filter(F.col("_rank").between(band_start, band_end - 1)),
                )
            )
        )
        completed = (
            stack(band_matches)
            .groupBy("pattern")
            .agg((F.count_distinct(item_col) > limit).alias("full"))
            .filter("full")
        )
        anchors = prepare_lookup(anti_join(anchors, completed, ["pattern"]))
        band_start = band_end
        band_end = _BAND_GROWTH_FACTOR * band_end
    return stack(
        [
            *band_matches,
            matcher.join(anchors, ranked.filter(F.col("_rank") >= band_start)),
        ]
    )


def top_matches(
    patterns: DataFrame, texts: DataFrame, order: Order, item_col: str, limit: int
) -> DataFrame:
    """Return each pattern's top ``limit`` matches, ranked by ``place``. ``texts`` must have one row per item.

    Rows with the same text are capped at ``limit`` first, so a heavily duplicated text is matched at most that often.
    """
    candidates = top_per_group(texts, ["text"], order, limit).drop("place")
    return top_per_group(
        leading_matches(patterns, candidates, order, item_col, limit),
        ["pattern"],
        order,
        limit,
    )
