"""Classify URLs using host and path rules and a URL blocklist. Only built-in Spark functions are used.

The blocklist may be as large as the crawl. A size-bounded blocked Bloom filter rules out most pages map-side,
without a shuffle. Only candidate matches are shuffled into an exact join, which removes the filter's false positives.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import unique_column_name
from tracklake.session import (
    MAX_BROADCAST_BYTES,
    enable_skew_join_optimization,
    materialize,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Matches userinfo, a leading "www.", a trailing dot and the default ports.
_HOST_STRIP_PATTERN = r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z"
# Matches empty query parameters and tracking parameters.
_TRACKING_PARAM_PATTERN = r"^(?:\z|utm_|(?:fbclid|gclid|msclkid)=)"
# A block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_WORDS_PER_BLOCK = 8
_BROADCAST_BYTES_PER_BLOCK = 128


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` (lower-case) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, userinfo, ``www.``, default port, fragment, tracking parameters, and repeated and trailing
    slashes. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), _HOST_STRIP_PATTERN, "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    query_params = F.sort_array(
        F.filter(
            F.split(_extract_url_part(url, 3), "&"),
            lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    full_url = F.concat(host, path, F.lit("?"), F.array_join(query_params, "&"))
    return F.when(
        _extract_url_part(url, 1) != "",
        F.regexp_replace(full_url, r"^([^?]*)\?\z", "$1"),
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as a table of ``block`` ids and their ``words``. Each key hashes to a single block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, keys: DataFrame, key_count: int, bits_per_key: int
    ) -> BlockedBloomFilter:
        """Build a filter on column ``key``, capped at the broadcast limit at the cost of more false positives."""
        max_blocks = (
            MAX_BROADCAST_BYTES.of(keys.sparkSession) // _BROADCAST_BYTES_PER_BLOCK
        )
        block_count = max(
            1,
            min(
                math.ceil(key_count * bits_per_key / (64 * _WORDS_PER_BLOCK)),
                max_blocks,
            ),
        )
        block, bit_positions = cls._address(F.col("key"), block_count)
        words = [
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
            for bit in bit_positions
        ]
        return cls(
            materialize(
                keys.groupBy(block.alias("block")).agg(F.array(*words).alias("words"))
            ),
            block_count,
        )

    def probe(self, df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``: true if ``key_col`` is an inserted key or a false positive. Null keys yield false."""
        block_col = unique_column_name(df, "_block")
        words_col = unique_column_name(df, "_words")
        block, bit_positions = self._address(F.col(key_col), self.block_count)
        all_bits_set = reduce(
            and_,
            [
                F.bit_get(F.col(words_col)[word], bit) == 1
                for word, bit in enumerate(bit_positions)
            ],
        )
        joined_df = df.join(
            F.broadcast(self.blocks.toDF(block_col, words_col)),
            block == F.col(block_col),
            "left",
        )
        return joined_df.withColumn(
            flag_col,
            F.col(key_col).isNotNull() & F.coalesce(all_bits_set, F.lit(False)),
        ).drop(block_col, words_col)

    @staticmethod
    def _address(key: Column, block_count: int) -> tuple[Column, list[Column]]:
        bit_hash = F.xxhash64(F.lit(1), key)
        bit_positions = [
            F.shiftrightunsigned(bit_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        ]
        return F.pmod(F.xxhash64(key), F.lit(block_count)), bit_positions


def judge_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the name of the matching ``rule``, and a ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked if and
    only if its ``canonical_url`` equals that of a ``url`` in ``blocklist``. A URL that is null or has no ``://`` gets
    an empty host and path and is allowed; such URLs and duplicates are ignored in the blocklist. Returns one row per
    row of ``pages``, overwriting any existing columns with these four names.
    """
    enable_skew_join_optimization(pages.sparkSession)
    key_col, candidate_col, blocklist_col = (
        unique_column_name(pages, prefix)
        for prefix in ("_canonical", "_suspect", "_listed")
    )
    blocked_keys = blocklist.select(canonical_url(F.col("url")).alias("key")).distinct()
    blocked_keys, metrics = materialize_with_metrics(blocked_keys, as_table=True)
    bloom_filter = BlockedBloomFilter.build(
        blocked_keys.dropna(), metrics["rows"], bits_per_url
    )

    with_rules_df = (
        pages.withColumns(
            {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
        )
        .withColumns(
            {
                "rule": _matching_rule_field(rules, "name"),
                "verdict": _matching_rule_field(rules, "verdict"),
            }
        )
        .withColumn(
            key_col, F.when(F.col("rule").isNull(), canonical_url(F.col("url")))
        )
    )
    probed_df = bloom_filter.probe(with_rules_df, key_col, candidate_col)
    non_candidates_df = probed_df.filter(~F.col(candidate_col)).withColumn(
        "verdict", F.coalesce("verdict", F.lit(ALLOW))
    )
    verified_df = (
        probed_df.filter(candidate_col)
        .join(
            blocked_keys.toDF(blocklist_col).hint("shuffle_hash"),
            F.col(key_col) == F.col(blocklist_col),
            "left",
        )
        .withColumn(
            "verdict", F.when(F.col(blocklist_col).isNull(), ALLOW).otherwise(BLOCK)
        )
        .drop(blocklist_col)
    )
    return non_candidates_df.union(verified_df).drop(key_col, candidate_col)


def _matching_rule_field(rules: Sequence[UrlRule], field: str) -> Column:
    """Return ``field`` of the highest-precedence rule matching columns ``host`` and ``path``, or null if none does."""
    dotted_host = F.concat(F.lit("."), "host")
    cases = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            getattr(rule, field),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(*cases, F.lit(None).cast("string"))
