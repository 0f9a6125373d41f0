"""Helpers for writing, reading and comparing test tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.sources.schemas import SCHEMAS


def write_table(path, table_name, rows):
    """Write dict rows to a Parquet file using the table's schema. Missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_snapshot(folder, **tables):
    """Write a snapshot of the given tables and return its path. All other tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_snapshot(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def make_extract_records(file_name, *records, delivery_id=1):
    """Build the ``extract_records`` rows for one file."""
    return [
        dict(
            delivery_id=delivery_id,
            file_name=file_name,
            record_no=record_no,
            csv_record=record,
        )
        for record_no, record in enumerate(records)
    ]


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def dicts(df):
    return [row.asDict() for row in df.collect()]


def tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first, selecting only ``columns`` if given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def same_rows(left_df, right_df):
    return sorted(repr(tuple(row)) for row in left_df.collect()) == sorted(
        repr(tuple(row)) for row in right_df.collect()
    )


def _is_close(actual, expected):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that two collections of dicts match on the columns of ``actual``, ignoring row order."""
    expected = list(expected)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []

    def sort_key(row):
        return repr(
            [row[name] for name in columns if not isinstance(row[name], (float, list))]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"got and expected {mismatches} in {sort_key(actual_row)}"
