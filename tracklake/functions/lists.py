"""Column expressions for parsing, formatting and aggregating lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.functions.text import as_column, null_to_empty, trimmed
from tracklake.functions.values import INTEGER_PATTERN

_QUOTED_ITEM_PATTERN = "'[^']*+'|\"[^\"]*+\""
_LIST_LITERAL_PATTERN = rf"\A\[ *+(?:(?:{_QUOTED_ITEM_PATTERN})(?: *+, *+(?:{_QUOTED_ITEM_PATTERN}))*+)? *+\]\z"


def id_list(text: Column | str) -> Column:
    """Parse comma-separated ids, keeping order and duplicates. Non-integers are skipped; null yields an empty array."""
    id_pattern = rf"(?U)(?:\A|,)\s*+({INTEGER_PATTERN})\s*+(?=,|\z)"
    return F.regexp_extract_all(null_to_empty(text), F.lit(id_pattern), 1).cast(
        "array<bigint>"
    )


def format_id_list(ids: Column | str) -> Column:
    """Join ids with commas. Null elements are skipped, and a null array yields an empty string."""
    return F.concat_ws(",", as_column(ids).cast("array<string>"))


def list_items(text: Column | str) -> Column:
    """Parse a list literal such as ``['a', "l'b"]``. Null or malformed input yields an empty array."""
    text = as_column(text)
    valid_literal = F.when(text.rlike(_LIST_LITERAL_PATTERN), text).otherwise("")
    return F.regexp_extract_all(valid_literal, F.lit("(?s)(['\"])(.*?)\\1"), 2)


def semicolon_list(text: Column | str) -> Column:
    """Split on semicolons and drop empty items. Items are not trimmed."""
    return F.array_remove(F.split(null_to_empty(text), ";"), "")


def flatten_list_text(text: Column | str) -> Column:
    """Convert ``['a', 'b']`` to ``a,b``. Input that is not enclosed in brackets is only trimmed."""
    text = as_column(text)
    items = F.split(F.substring(text, 2, F.length(text) - 2), ",")
    unquoted = F.transform(
        items, lambda item: F.btrim(F.btrim(trimmed(item), F.lit("'")), F.lit('"'))
    )
    return F.when(text.like("[%]"), F.array_join(unquoted, ",")).otherwise(
        trimmed(text)
    )


def null_if_empty(items: Column) -> Column:
    return F.nullif(items, F.array())


def empty_if_null(items: Column | str) -> Column:
    return F.coalesce(items, F.array())


def concat_distinct(value: Column | str, separator: str = ", ") -> Column:
    """Aggregate a group's distinct non-null values into a sorted, delimited string, or null if there are none."""
    values = F.sort_array(F.collect_set(value))
    return F.when(
        F.size(values) > 0, F.array_join(values.cast("array<string>"), separator)
    )


def collect_in_order(
    value: Column | str, *order_by: Column | str, where: Column | None = None
) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``, optionally filtering rows with ``where``."""
    entry = F.struct(*order_by, as_column(value).alias("_value"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["_value"]
