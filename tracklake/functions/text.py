"""Column expressions for handling whitespace, stripping markup and extracting words."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Markup tags and stray characters that suppliers' editors leave in album descriptions.
LAYOUT_TAGS = (
    "p|br|div|span|b|i|u|em|strong|ul|a|li|font|table|tbody|tr|thead|td|center|iframe|col|img|h4|h3|h2|ol|sup|"
    "blockquote|hr|w|m|xml"
)
LAYOUT_CHARACTERS = r"[\t\n\]+*]"

# Stop words for album keywords. Only words of four or more letters need to be listed.
STOP_WORDS = ["this", "that", "with", "without", "upon", "from", "they"]

# Matches consecutive capitalised words, such as a person or band name.
PROPER_NAME_PATTERN = r"(?U)\b[A-Z][a-z]++(?:\s++[A-Z][A-Za-z]++\b)*+\b"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def trimmed_or_null(text: Column | str) -> Column:
    return empty_to_null(trimmed(text))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty or whitespace-only strings to null. Other values are not trimmed."""
    text = as_column(text)
    return F.when(text.rlike(r"(?U)\S"), text)


def null_word_to_null(text: Column | str) -> Column:
    """Convert empty strings and the string ``NULL``, which exports use for missing values, to null."""
    text = as_column(text)
    return F.when(~text.rlike(r"(?iU)\A(?:\s*null\s*)?\z"), text)


def strip_tags(text: Column | str) -> Column:
    """Remove everything from a ``<`` to the next ``>``."""
    return F.regexp_replace(text, "<[^>]*+>", "")


def strip_innermost_tags(text: Column | str) -> Column:
    """Remove tags, preserving any ``<`` that does not open a tag, as in ``a < b <i>x</i>``."""
    return F.regexp_replace(text, "<[^<>]*+>", "")


def strip_layout(text: Column | str) -> Column:
    """Remove layout tags and characters, then any remaining tags starting with ``p``. Null yields an empty string."""
    layout_pattern = rf"(?iU)<\s*+/?\s*+(?:{LAYOUT_TAGS})\b[^>]*+>|{LAYOUT_CHARACTERS}"
    return F.regexp_replace(
        F.regexp_replace(null_to_empty(text), layout_pattern, ""), "</?p[^>]*+>", ""
    )


def ascii_folded(text: Column) -> Column:
    """Apply NFKD and drop non-ASCII characters. Uses a UDF because Spark has no built-in Unicode normalisation."""

    @F.arrow_udf("string")
    def fold_to_ascii(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), r"[^\x00-\x7f]+", ""
        )

    return fold_to_ascii(text)


def name_groups(text: Column | str) -> Column:
    """Extract distinct sequences of capitalised words, in order of first occurrence."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(PROPER_NAME_PATTERN), 0))


def keywords(text: Column | str) -> Column:
    """Extract distinct lowercased words of four or more letters, excluding stop words, in order of first occurrence."""
    words = F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}{4,}+"), 0), F.lower)
    return F.array_except(words, F.lit(STOP_WORDS))
