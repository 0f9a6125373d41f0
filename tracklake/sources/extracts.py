"""Parse delivered CSV files from the raw records table.

``extract_records`` has one row per CSV record: delivery_id, file_name, record_no (zero-based) and csv_record. Headers
and column order vary between deliveries, so each file's header is parsed into a single row and joined back to the
file's records. Records are parsed in their existing partitions, without collecting a whole file in one place.

A record is *broken* if it has a stray or unclosed quote or an unquoted line break, and *overlong* if it has more
cells than record 0. *Data rows* are the remaining non-empty records after a usable header.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.lists import empty_if_null
from tracklake.functions.text import trimmed
from tracklake.functions.values import nested_literal
from tracklake.session import broadcast_if_small, materialize, materialize_with_metrics
from tracklake.sources.extract_layout import (
    AUDIO_ANALYSIS,
    EXPECTED_COLUMNS,
    TRACK_SHEET,
)

FILE_KEY = ["delivery_id", "file_name"]
FILE_ORDER = ["delivery_id", "record_no"]

# An audio analysis header ends at the first record within this limit that contains the id column name.
MAX_HEADER_SEARCH_RECORDS = 10
HEADER_MARKER = "track_id"
TRACK_SHEET_HEADER_RECORDS = 3
# Placeholders that spreadsheet exports write for unnamed header cells.
UNNAMED_HEADER_VALUES = ["", "nan", "unnamed"]
# The default ``maxColumns`` of Spark's CSV reader.
MAX_COLUMNS = 20_480

# Estimated metadata size per file: its id, its dimensions and a maximum-length file name.
_FILE_BYTES = 320
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_CELL_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'


class TooManyColumns(ValueError):
    """Raised when a file has more than ``MAX_COLUMNS`` distinct columns across deliveries."""


def split_cells(record: Column) -> Column:
    """Split a CSV record into unquoted cells, with empty cells as null. Return null for a broken record."""
    regex_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_CONTENT_PATTERN), 1
    )
    cells = F.when(~record.rlike('["\r\n]'), F.split(record, ",")).when(
        record.rlike(_VALID_RECORD_PATTERN), regex_cells
    )
    return F.transform(
        cells, lambda cell: F.when(cell != "", F.replace(cell, F.lit('""'), F.lit('"')))
    )


def _record_text() -> Column:
    record = F.col("csv_record")
    return F.when(
        F.col("record_no") == 0, F.regexp_replace(record, "\\A\ufeff", "")
    ).otherwise(record)


def _flatten_header_name(header: Column, position: Column) -> Column:
    parts = F.transform(
        header, lambda record: F.lower(trimmed(F.get(record["cells"], position)))
    )
    name = F.array_join(
        F.filter(parts, lambda part: ~part.isin(UNNAMED_HEADER_VALUES)), "_"
    )
    return F.btrim(F.regexp_replace(name, "_+", "_"), F.lit("_"))


def find_headers(records: DataFrame) -> DataFrame:
    """Return the header record count (``header_records``) and column ``names`` of each file with a usable header.

    A header is unusable if it cannot be found, or if one of its records is missing or broken.
    """
    record_no = F.col("record_no")
    file_name = F.col("file_name")
    marker_record_no = F.min(
        F.when(F.col("csv_record").rlike(f"(?i){HEADER_MARKER}"), record_no)
    )
    header_record_count = (
        F.when(file_name == AUDIO_ANALYSIS, marker_record_no + 1)
        .when(file_name == TRACK_SHEET, TRACK_SHEET_HEADER_RECORDS)
        .otherwise(1)
    )
    leading_records = F.collect_list(
        F.struct(record_no, split_cells(_record_text()).alias("cells"))
    )
    header_candidates = (
        records.filter(record_no.between(0, MAX_HEADER_SEARCH_RECORDS - 1))
        .groupBy(*FILE_KEY)
        .agg(
            header_record_count.alias("header_records"),
            F.sort_array(leading_records).alias("top"),
        )
    )
    header = F.filter(
        "top",
        lambda row: (row["record_no"] < F.col("header_records"))
        & row["cells"].isNotNull(),
    )
    names = F.transform(
        F.col("header")[0]["cells"],
        lambda _, position: _flatten_header_name(F.col("header"), position),
    )
    return (
        header_candidates.withColumn("header", header)
        .filter(F.size("header") == F.col("header_records"))
        .select(*FILE_KEY, "header_records", names.alias("names"))
    )


class Extracts:
    """Reader for the named files (all files by default) across all deliveries.

    Set ``reused`` to materialise the parsed records for jobs that read them more than once.
    """

    def __init__(self, records: DataFrame, *file_names: str, reused: bool = False):
        if file_names:
            records = records.filter(F.col("file_name").isin(*file_names))
        self._raw = records
        self.headers, metrics = materialize_with_metrics(find_headers(records))
        self._file_count = metrics["rows"]
        classified = self._classify(records)
        self.records = materialize(classified) if reused else classified

    def _classify(self, records: DataFrame) -> DataFrame:
        header_dims = self.headers.select(
            *FILE_KEY,
            "header_records",
            F.size("names").cast("bigint").alias("column_count"),
        )
        # Keep ``cells`` non-nullable, or Spark would push down a null check and parse every record twice.
        parsed = records.withColumn("cells", empty_if_null(split_cells(_record_text())))
        kind = (
            F.when(F.col("header_records").isNull(), "unusable_header")
            .when(F.col("record_no").between(0, F.col("header_records") - 1), "header")
            .when(F.col("csv_record") == "", "empty")
            .when(F.size("cells") == 0, "broken")
            .when(F.size("cells") > F.col("column_count"), "overlong")
            .otherwise("data")
        )
        return (
            parsed.join(
                broadcast_if_small(header_dims, self._file_count * _FILE_BYTES),
                FILE_KEY,
                "left",
            )
            .withColumn("kind", kind)
            .withColumn(
                "csv_record", F.when(F.col("kind") != "data", F.col("csv_record"))
            )
        )

    def data_rows(self, file_name: str) -> DataFrame:
        """Return a file's data rows, with their values in the positional ``cells`` array."""
        return self.records.filter(
            (F.col("file_name") == file_name) & (F.col("kind") == "data")
        )

    def rows(
        self,
        file_name: str,
        columns: Sequence[str] | Mapping[str, str] | None = None,
        arrays: Mapping[str, Sequence[str]] | None = None,
        extra: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Return a file's data rows: delivery_id, record_no and columns resolved by header name (null if missing).

        ``columns`` lists header names or maps output names to them, and defaults to the file's expected
        columns. Each entry of ``arrays`` combines several source columns into one array column.
        ``extra`` adds expressions over the columns of ``data_rows``.
        """
        columns = EXPECTED_COLUMNS[file_name] if columns is None else columns
        column_mapping = (
            dict(columns)
            if isinstance(columns, Mapping)
            else {name: name for name in columns}
        )
        column_groups = {"_named": list(column_mapping.values()), **(arrays or {})}
        positions = self.headers.filter(F.col("file_name") == file_name).select(
            "delivery_id",
            *[_positions(names).alias(group) for group, names in column_groups.items()],
        )
        size_in_bytes = self._file_count * (
            _FILE_BYTES + 4 * sum(map(len, column_groups.values()))
        )
        with_positions = self.data_rows(file_name).join(
            broadcast_if_small(positions, size_in_bytes), "delivery_id"
        )
        return with_positions.select(
            *FILE_ORDER,
            *extra,
            *[
                F.expr(f"get(cells, _named[{index}])").alias(name)
                for index, name in enumerate(column_mapping)
            ],
            *[
                F.transform(group, lambda position: F.get("cells", position)).alias(
                    group
                )
                for group in arrays or {}
            ],
        )

    def rows_by_position(self, file_name: str, names: Sequence[str]) -> DataFrame:
        """Return a file's data rows with ``names`` assigned by position, ignoring the header names."""
        cell_exprs = [
            f"get(cells, {position}) AS {name}" for position, name in enumerate(names)
        ]
        return self.data_rows(file_name).selectExpr(*FILE_ORDER, *cell_exprs)

    def whole_rows(self, file_name: str, extra: Sequence[Column] = ()) -> DataFrame:
        """Return a file's data rows with the union of the columns from all deliveries.

        Names that are empty or collide with ``FILE_ORDER`` are prefixed with ``_``, which no header name starts with.
        """
        names = self._column_names(file_name)
        column_mapping = {
            f"_{name}" if name in ("", *FILE_ORDER) else name: name for name in names
        }
        return self.rows(file_name, column_mapping, extra=extra)

    def _column_names(self, file_name: str) -> list[str]:
        """Return the file's expected columns, followed by the sorted additional columns from all deliveries."""
        expected = EXPECTED_COLUMNS[file_name]
        unexpected = F.explode(
            F.array_except("names", nested_literal(expected, "array<string>"))
        )
        headers = self.headers.filter(F.col("file_name") == file_name)
        names = [
            *expected,
            *sorted(
                name
                for (name,) in headers.select(unexpected).distinct().take(MAX_COLUMNS)
            ),
        ]
        if len(names) > MAX_COLUMNS:
            column_count, delivery_id = headers.agg(
                F.max(F.struct(F.size("names"), "delivery_id"))
            ).first()[0]
            raise TooManyColumns(
                f"The deliveries of {file_name} have more than {MAX_COLUMNS} different columns;"
                f" the widest is delivery {delivery_id}, with {column_count}."
            )
        return names

    def rejects(self) -> DataFrame:
        """Return the rejected records with their raw text and rejection reason."""
        rejected = self.records.filter(
            F.col("kind").isin("broken", "overlong", "unusable_header")
        )
        return rejected.select(
            *FILE_KEY, "record_no", F.col("kind").alias("reason"), "csv_record"
        )

    def record_counts(self) -> DataFrame:
        """Count each file's records by kind. Only ``records`` is populated for files without a usable header."""
        kind = F.col("kind")
        conditions = {
            "empty_records": kind == "empty",
            "broken_records": kind == "broken",
            "overlong_records": kind == "overlong",
            "data_rows": kind == "data",
            "short_rows": (kind == "data") & (F.size("cells") < F.col("column_count")),
        }
        has_usable_header = F.max("header_records").isNotNull()
        return self.records.groupBy(*FILE_KEY).agg(
            F.count("*").alias("records"),
            F.max("header_records").alias("header_records"),
            F.max("column_count").alias("column_count"),
            *[
                F.when(has_usable_header, F.count_if(condition)).alias(name)
                for name, condition in conditions.items()
            ],
        )

    def file_report(self) -> DataFrame:
        """Return ``record_counts`` with each file's header validation error, if any."""
        return self._with_header_problem(self.record_counts())

    def header_problems(self) -> DataFrame:
        """Return the files whose header is unusable or lacks expected columns, without parsing any more records."""
        return self._with_header_problem(self._raw.select(*FILE_KEY).distinct()).dropna(
            subset="header_problem"
        )

    def _with_header_problem(self, files: DataFrame) -> DataFrame:
        expected = nested_literal(EXPECTED_COLUMNS, "map<string, array<string>>")
        missing = F.array_except(F.try_element_at(expected, "file_name"), "names")
        error_code = F.when(F.col("names").isNull(), "unusable_header").when(
            F.size(missing) > 0, "missing_columns"
        )
        return files.join(
            self.headers.select(*FILE_KEY, "names"), FILE_KEY, "left"
        ).select(
            *files.columns,
            error_code.alias("header_problem"),
            missing.alias("missing_columns"),
        )


def map_cells(
    rows: DataFrame, clean_fn: Callable[[Column], Column], skip: Sequence[str] = ()
) -> DataFrame:
    """Apply ``clean_fn`` to every column except those in ``FILE_ORDER`` or ``skip``."""
    names = [name for name in rows.columns if name not in (*FILE_ORDER, *skip)]
    return rows.withColumns({name: clean_fn(cell_column(name)) for name in names})


def cell_column(name: str) -> Column:
    """Return a quoted column reference for a header name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _positions(wanted: Sequence[str]) -> Column:
    """Return the first zero-based index of each ``wanted`` name in a header's ``names``, or -1 if it is absent."""
    names = nested_literal(list(wanted), "array<string>")
    return F.transform(
        names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
