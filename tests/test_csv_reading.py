"""Tests for parsing CSV records, cells and headers. The malformed CSV data is synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from tests.plain.reading import parse_record_cells
from tests.snapshots import make_extract_records, tuples, write_snapshot
from tracklake.plans.ingest.receiving import receive_delivery
from tracklake.session import create_local_df
from tracklake.sources.deliveries import cut_records
from tracklake.sources.extracts import Extracts, split_cells
from tracklake.sources.store import Store


def test_split_cells_matches_reference_parser(spark):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\n', repeat=length)
    ]
    records += ['"' + 'x""' * 100_000 + '"', '"a",' * 20_000]
    cells_df = create_local_df(spark, zip(records), "record string").select(
        split_cells(F.col("record"))
    )
    assert [cells for (cells,) in cells_df.collect()] == [
        parse_record_cells(record) for record in records
    ]


def test_header_problems_and_rejects_report_file_record_and_reason(spark, tmp_path):
    records = [
        *make_extract_records(
            "genres.csv", "title,#tracks,top_level", "a,1,0", 'a"b,1,0', "a,1,0,x", ""
        ),
        *make_extract_records("audio_analysis.csv", "no,header"),
        *make_extract_records("notes.csv", "anything"),
    ]
    extracts = Extracts(
        Store(spark, write_snapshot(tmp_path, extract_records=records)).read(
            "extract_records"
        )
    )
    assert tuples(extracts.header_problems()) == [
        (1, "audio_analysis.csv", "unusable_header", None),
        (1, "genres.csv", "missing_columns", ["genre_id"]),
    ]
    assert tuples(extracts.rejects()) == [
        (1, "audio_analysis.csv", 0, "unusable_header", "no,header"),
        (1, "genres.csv", 2, "broken", 'a"b,1,0'),
        (1, "genres.csv", 3, "overlong", "a,1,0,x"),
    ]


def test_split_records_handles_very_long_records(spark):
    records = ['"' + 'x""\n' * 200_000 + '"', '"a",' * 100_000]
    files_df = create_local_df(
        spark, [("\r".join(records).encode(),)], "content binary"
    )
    assert tuples(cut_records(files_df)) == list(enumerate(records))


def test_each_folder_is_ingested_as_one_delivery(spark, tmp_path, store_dir):
    for name in ("monday", "tuesday"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "genres.csv").write_text(
            f"\ufeffgenre_id,#tracks,title,top_level\n1,2,{name},0", "utf-8"
        )
    delivery_dfs = [
        receive_delivery(spark, None, store_dir, str(tmp_path / name))
        for name in ("monday", "tuesday", "monday")
    ]
    reports = [
        tuples(Extracts(df).file_report(), "delivery_id", "data_rows", "header_problem")
        for df in delivery_dfs
    ]
    assert reports == [[(1, 1, None)], [(2, 1, None)], []]
    assert Store(spark, None, store_dir).read("extract_records").count() == 4
