"""Remove boilerplate lines that repeat across a site's pages, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import unique_column_name
from tracklake.operators.keyed import allow_skew_join
from tracklake.session import (
    MAX_GROUP_ROWS,
    enable_skew_join_optimization,
    prepare_lookup,
)

# Most boilerplate lines appear on well under 1% of a site's pages, while content lines appear on only one or two pages.
MAX_PAGE_SHARE = 0.001
# Minimum size of a page body (about 50 words), counting only lines that are too long to be menu entries.
MIN_BODY_BYTES = 300
MIN_BODY_LINE_BYTES = 20

_PADDING_CHARS = " \t\r"


def _line_keys(lines: Column) -> Column:
    """Return a 64-bit hash of each trimmed line, or null for a blank line."""
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(_PADDING_CHARS)))
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def _sorted_array_contains(key: Column, sorted_array: Column) -> Column:
    """Binary search a non-empty ascending array. ``array_contains`` would be quadratic on a long page of boilerplate."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, next_index) <= key, next_index).otherwise(
            index
        )

    bits = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(key)


def _sum_line_bytes(lines_col: str, min_line_bytes: int) -> Column:
    sizes = F.filter(
        F.transform(lines_col, F.octet_length), lambda size: size >= min_line_bytes
    )
    return F.aggregate(sizes, F.lit(0), lambda total, size: total + size)


def boilerplate_lines(
    docs: DataFrame, site: Column, max_share: float = MAX_PAGE_SHARE, min_pages: int = 3
) -> DataFrame:
    """Return the ``site``, ``line`` hash and ``share`` of each line on more than ``max_share`` of a site's pages.

    A line counts once per page and must appear on at least ``min_pages`` pages, because every line on a small site has
    a high share. Counts are pre-aggregated per task and grouped by site and line, so a hot site spreads over all tasks.
    """
    pages = docs.select(site.alias("site"), "text").filter(F.col("site").isNotNull())
    distinct_lines = F.array_distinct(
        F.array_compact(_line_keys(F.split("text", "\n")))
    )
    page_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    return (
        pages.select("site", F.explode(distinct_lines).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(allow_skew_join(page_counts, ["site"]), "site")
        .select("site", "line", (F.col("pages") / F.col("site_pages")).alias("share"))
        .filter(F.col("share") > max_share)
    )


def remove_boilerplate(
    docs: DataFrame, site: Column, max_share: float = MAX_PAGE_SHARE, min_pages: int = 3
) -> DataFrame:
    """Remove each site's boilerplate (see ``boilerplate_lines``) from ``text`` and add a ``lines_removed`` count.

    ``site`` is an expression such as ``url_host(F.col("url"))``. Lines are split on LF and compared after trimming
    spaces, tabs and CR. All other lines, including blank ones, are kept unchanged and in order, as is a line whose
    share equals ``max_share``. Each input row is one page and produces one output row, even if it is a duplicate or
    its ``doc_id`` or ``text`` is null. Pages with a null site are unchanged, and null text stays null. An existing
    ``lines_removed`` column is replaced.

    Duplicates and near-duplicates of an article also repeat its lines. To avoid removing the article from every copy,
    a page is left unchanged if it would become blank or lose a body (see ``MIN_BODY_BYTES``) larger than what remains.

    Each page is joined with one array of its site's boilerplate hashes. Regardless of the site's page count, that array
    is shorter than the average number of lines per page divided by ``max_share``. Text is therefore shuffled only if
    the arrays for all sites are too large to broadcast, in which case large sites are salted.
    """
    if max_share <= 0:
        raise ValueError(
            f"The share of a site's pages must be above 0, not {max_share}."
        )
    enable_skew_join_optimization(docs.sparkSession)
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("_site", "_salts", "_salt", "_listed", "_lines", "_kept")
    ]
    site_col, num_salts_col, salt_col, boilerplate_col, lines_col, content_col = (
        temp_cols
    )
    # Wrap the site in an array so that a null site is a regular join key and is salted too.
    pages = docs.withColumn(site_col, F.array(site))
    site_salts = pages.groupBy(site_col).agg(
        F.ceil(F.count("*") / MAX_GROUP_ROWS.of(docs.sparkSession)).alias(num_salts_col)
    )
    large_sites = prepare_lookup(site_salts.filter(F.col(num_salts_col) > 1))
    salt_count = F.coalesce(num_salts_col, F.lit(1))
    boilerplate_by_site = (
        boilerplate_lines(docs, site, max_share, min_pages)
        .groupBy(F.array("site").alias(site_col))
        .agg(F.sort_array(F.collect_list("line")).alias(boilerplate_col))
        .join(large_sites, site_col, "left")
        .select(
            site_col,
            F.explode(F.sequence(F.lit(0), salt_count - 1)).alias(salt_col),
            boilerplate_col,
        )
    )

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        return F.when(~_sorted_array_contains(line_hash, F.col(boilerplate_col)), line)

    content_lines = F.array_compact(
        F.zip_with(lines_col, _line_keys(F.col(lines_col)), null_if_boilerplate)
    )
    has_content = F.exists(
        content_col, lambda line: F.btrim(line, F.lit(_PADDING_CHARS)) != ""
    )
    removed_body_bytes = _sum_line_bytes(
        lines_col, MIN_BODY_LINE_BYTES
    ) - _sum_line_bytes(content_col, MIN_BODY_LINE_BYTES)
    keeps_body = removed_body_bytes <= F.greatest(
        _sum_line_bytes(content_col, 0), F.lit(MIN_BODY_BYTES - 1)
    )
    num_removed = (
        F.when(
            has_content & keeps_body,
            F.array_size(lines_col) - F.array_size(content_col),
        )
        .otherwise(0)
        .cast("long")
    )
    return (
        pages.join(large_sites, site_col, "left")
        .withColumn(salt_col, F.pmod(F.xxhash64("doc_id", "text"), salt_count))
        .join(prepare_lookup(boilerplate_by_site), [site_col, salt_col], "left")
        .withColumn(
            lines_col, F.when(F.col(boilerplate_col).isNotNull(), F.split("text", "\n"))
        )
        # Use explode so the column is evaluated once; a plain projection is re-evaluated for each downstream filter on it.
        .withColumn(content_col, F.explode(F.array(content_lines)))
        .withColumn(
            "text",
            F.when(num_removed > 0, F.array_join(content_col, "\n")).otherwise(
                F.col("text")
            ),
        )
        .withColumn("lines_removed", num_removed)
        .drop(*temp_cols)
    )
