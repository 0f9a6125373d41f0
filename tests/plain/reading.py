"""Reference parsers for values and CSV files, written for clarity rather than speed."""

import datetime
import math
import re
from collections import defaultdict
from itertools import zip_longest

FEATURES = "acousticness danceability energy instrumentalness liveness speechiness tempo valence".split()
STOP_WORDS = {"this", "that", "with", "without", "upon", "from", "they"}


def trim(text):
    return None if text is None else text.strip()


def integer(text):
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,18}", text.strip()) else None


def number(text):
    if (
        text
        and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text.strip())
        and math.isfinite(float(text))
    ):
        return float(text)
    return None


def nan_to_none(value):
    return None if value is None or math.isnan(value) else value


def _parse_date(text, pattern, formats):
    for date_format in formats if text and re.fullmatch(pattern, text) else []:
        try:
            return datetime.datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def us_date(text):
    return _parse_date(
        text,
        r"\d\d?/\d\d?/\d{4}( \d\d?:\d\d:\d\d [AP]M)?",
        ["%m/%d/%Y", "%m/%d/%Y %I:%M:%S %p"],
    )


def iso_date(text):
    return _parse_date(
        text, r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", ["%Y-%m-%d", "%Y-%m-%d %H:%M:%S"]
    )


def ids(text):
    return [
        value for value in map(integer, (text or "").split(",")) if value is not None
    ]


def items(text):
    item_pattern = "'[^']*'|\"[^\"]*\""
    if not text or not re.fullmatch(
        rf"\[ *(({item_pattern})( *, *({item_pattern}))*)? *\]", text
    ):
        return []
    return [quoted[1:-1] for quoted in re.findall(item_pattern, text)]


def titles(text):
    return [title for title in (text or "").split(";") if title]


def distinct(values):
    return list(dict.fromkeys(values))


def keywords(text):
    words = "".join(
        character if character.isalpha() else " " for character in text or ""
    ).split()
    return distinct(
        word.lower()
        for word in words
        if len(word) >= 4 and word.lower() not in STOP_WORDS
    )


def index_by_id(table, id_column):
    return {row[id_column]: row for row in table}


def requests(tables, *kinds):
    requests_by_id = index_by_id(
        [row for row in tables["request_log"] if row["request_kind"] in kinds],
        "request_id",
    )
    return sorted(
        requests_by_id.values(),
        key=lambda row: (row["requested_at"], row["request_id"]),
    )


def parse_record_cells(record):
    """Parse a CSV record into cells, returning None if it is malformed."""
    cells, state = [""], "start"
    for character in record:
        if state == "quoted":
            state = "closed" if character == '"' else state
            cells[-1] += "" if character == '"' else character
        elif character == ",":
            cells.append("")
            state = "start"
        elif character == '"' and state != "bare":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            cells[-1] += character
            state = "bare"
    return None if state == "quoted" else [cell or None for cell in cells]


class DeliveredFile:
    """A parsed CSV file from a delivery.

    ``height`` is the number of header rows and ``names`` holds the column names. ``kinds`` and ``cells`` map record
    numbers to each record's classification and parsed cells.
    """

    def __init__(self, name, records):
        self.records = records
        self.cells = {
            record_no: parse_record_cells(
                text.removeprefix("\ufeff") if record_no == 0 else text
            )
            for record_no, text in records.items()
        }
        header_row_count = 3 if name == "tracks.csv" else 1
        if name == "audio_analysis.csv":
            header_row_count = next(
                (
                    record_no + 1
                    for record_no in range(10)
                    if "track_id" in records.get(record_no, "").lower()
                ),
                None,
            )
        self.height = (
            header_row_count
            if header_row_count
            and all(self.cells.get(record_no) for record_no in range(header_row_count))
            else None
        )
        self.kinds = {}
        if self.height:
            columns = zip_longest(
                *[self.cells[record_no] for record_no in range(header_row_count)]
            )
            self.names = [self._fused(column) for column in columns][
                : len(self.cells[0])
            ]
            self.kinds = {
                record_no: self._kind(record_no)
                for record_no in sorted(records)
                if record_no >= header_row_count
            }

    @staticmethod
    def _fused(header_cells):
        parts = [(cell or "").strip().lower() for cell in header_cells]
        return re.sub(
            "_+",
            "_",
            "_".join(part for part in parts if part not in ("nan", "unnamed")),
        ).strip("_")

    def _kind(self, record_no):
        if self.records[record_no] == "":
            return "empty"
        if self.cells[record_no] is None:
            return "broken"
        return "overlong" if len(self.cells[record_no]) > len(self.names) else "data"


def files(tables, file_name=None):
    records_by_file = defaultdict(dict)
    for row in tables["extract_records"]:
        if file_name in (None, row["file_name"]):
            records_by_file[row["delivery_id"], row["file_name"]][row["record_no"]] = (
                row["csv_record"]
            )
    return {
        key: DeliveredFile(key[1], records_by_file[key])
        for key in sorted(records_by_file)
    }


def data_rows(tables, name):
    """Return a file's data rows in file order, as dicts in which missing columns default to None."""
    rows = []
    for (delivery_id, _), file in files(tables, name).items():
        for record_no in [
            record_no for record_no, kind in file.kinds.items() if kind == "data"
        ]:
            row = defaultdict(
                type(None),
                reversed(list(zip_longest(file.names, file.cells[record_no]))),
            )
            rows.append(
                row
                | {
                    "delivery_id": delivery_id,
                    "record_no": record_no,
                    "_cells": file.cells[record_no],
                    "_file": file,
                }
            )
    return rows
