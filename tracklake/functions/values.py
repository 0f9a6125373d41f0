"""Column expressions for parsing integers, decimals, dates and durations from strings."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.functions.text import as_column

INTEGER_PATTERN = "-?[0-9]{1,18}"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"

_PADDED_INTEGER_PATTERN = rf"(?U)\A\s*+({INTEGER_PATTERN})\s*+\z"
_PADDED_NUMBER_PATTERN = rf"(?U)\A\s*+({NUMBER_PATTERN})\s*+\z"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MINUTES_SECONDS_PATTERN = ":[0-5][0-9]:[0-5][0-9]"
_US_DATE_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})(?: (?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AP]M)?\z"
_ISO_DATE_PATTERN = rf"\A({_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}})(?: (?:[01][0-9]|2[0-3]){_MINUTES_SECONDS_PATTERN})?\z"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def convert_columns(
    converter: Callable[[str], Column], *column_names: str
) -> dict[str, Column]:
    """Apply ``converter`` to each named column and return a mapping for ``withColumns``."""
    return {name: converter(name) for name in column_names}


def regexp_extract_as(
    text: Column | str, pattern: str, data_type: str, group: int = 1
) -> Column:
    """Extract a capture group from the first match and cast it to ``data_type``. Return null if there is no match."""
    # Unlike ``regexp_extract`` wrapped in ``nullif``, this evaluates the regex once even inside a filter or a lambda.
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0).try_cast(
        data_type
    )


def integer(text: Column | str) -> Column:
    """Parse an integer of up to 18 digits, allowing a minus sign and surrounding whitespace. ``12.0`` yields null."""
    return regexp_extract_as(text, _PADDED_INTEGER_PATTERN, "bigint")


def number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional exponent. ``NaN``, ``inf`` and ``1,204`` yield null."""
    matches = F.regexp_extract_all(text, F.lit(_PADDED_NUMBER_PATTERN), 1).cast(
        "array<double>"
    )
    return F.get(F.array_remove(F.array_remove(matches, math.inf), -math.inf), 0)


def whole_part(text: Column | str) -> Column:
    """Parse a number and truncate toward zero without floating-point precision loss. Return null on bigint overflow."""
    decimal_value = regexp_extract_as(text, _PADDED_NUMBER_PATTERN, "decimal(38,19)")
    magnitude = F.abs(number(text))
    return F.when(magnitude < 0.5, 0).when(
        magnitude < 1e19, decimal_value.try_cast("bigint")
    )


def is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def us_date(text: Column | str) -> Column:
    """Parse ``M/D/YYYY`` or ``M/D/YYYY h:mm:ss AM`` as a date. Return null if the date or time is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_US_DATE_PATTERN),
        F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )


def iso_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a date. Return null if the date or time is invalid."""
    return regexp_extract_as(text, _ISO_DATE_PATTERN, "date")


def clock_seconds(text: Column | str, strict: bool) -> Column:
    """Parse ``minutes:seconds`` into total seconds, as a decimal wide enough to avoid overflow.

    Unless ``strict`` is set, the seconds field is optional and any fields after it are ignored.
    """
    parts = F.split(text, ":")
    num_parts = F.size(parts)
    parsed_seconds = integer(F.get(parts, 1))
    seconds = (
        F.when(num_parts == 2, parsed_seconds)
        if strict
        else F.when(num_parts == 1, 0).otherwise(parsed_seconds)
    )
    return integer(parts[0]).cast("decimal(18,0)") * 60 + seconds


def clock_text(seconds: Column | str) -> Column:
    """Format seconds as ``m:ss``. Return null for negative values."""
    seconds = as_column(seconds)
    return F.when(
        seconds >= 0,
        F.format_string("%d:%02d", integer_divide(seconds, 60), seconds % 60),
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))
