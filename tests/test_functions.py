"""Test the column functions against hand-computed results. The malformed inputs are synthetic."""

import datetime
import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from tracklake.functions import answers, lists, text, values, vectors
from tracklake.session import create_local_df

DAY = datetime.date(2009, 1, 6)

CASES = {
    "trimmed": (text.trimmed, {"\xa0\t a b\u3000\n": "a b", "": ""}),
    "blank_to_null": (text.blank_to_null, {" \xa0\n": None, " a ": " a "}),
    "null_word_to_null": (
        text.null_word_to_null,
        {" Null\xa0": None, "": None, " ": " ", "nullo": "nullo"},
    ),
    "strip_tags": (
        text.strip_tags,
        {"a < b <i>x</i>": "a x", "<p></p>": "", "a <": "a <"},
    ),
    "strip_innermost_tags": (
        text.strip_innermost_tags,
        {"a < b <i>x</i>": "a < b x", "<<b>>": "<>"},
    ),
    "strip_layout": (
        text.strip_layout,
        {None: "", "< /B >[a]+\r\n<h1><pre>&amp;": "[a\r<h1>&amp;"},
    ),
    "ascii_folded": (text.ascii_folded, {"téléphone ﬁxe 18–24": "telephone fixe 1824"}),
    "name_groups": (
        text.name_groups,
        {"Anna McBell met Éloi, Zoé and Anna McBell": ["Anna McBell"]},
    ),
    "keywords": (text.keywords, {"With Piano, piano2 and cafés": ["piano", "cafés"]}),
    "integer": (
        values.integer,
        {
            " -012\xa0": -12,
            "12.0": None,
            "1,204": None,
            "9" * 19: None,
            "٣": None,
            "+1": None,
        },
    ),
    "number": (
        values.number,
        {
            "1.5e2 ": 150.0,
            "NaN": None,
            "inf": None,
            "1e999": None,
            ".5": None,
            "1d": None,
        },
    ),
    "whole_part": (
        values.whole_part,
        {
            "763.9": 763,
            "-2.5": -2,
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
            "1e-999": 0,
        },
    ),
    "us_date": (
        values.us_date,
        {
            "1/6/2009": DAY,
            "01/06/2009 12:44:45 AM": DAY,
            "2/30/2009": None,
            "1/6/2009 13:00:00 PM": None,
        },
    ),
    "iso_date": (
        values.iso_date,
        {"2009-01-06 23:59:59": DAY, "2009-1-6": None, "2009-01-06 24:00:00": None},
    ),
    "lenient_clock": (
        partial(values.clock_seconds, strict=False),
        {"3:30": 210, "1:02:03": 62, "4": 240, "4:": None},
    ),
    "strict_clock": (
        partial(values.clock_seconds, strict=True),
        {"3:30": 210, "1:02:03": None, "4": None},
    ),
    "clock_text": (
        lambda col: values.clock_text(values.integer(col)),
        {"65": "1:05", "3725": "62:05", "-1": None},
    ),
    "id_list": (lists.id_list, {"1, 2,x,,1,3.0,4 5": [1, 2, 1], None: []}),
    "list_items": (
        lists.list_items,
        {"['a', \"l'b, c\",'']": ["a", "l'b, c", ""], "['a'": [], "[a]": [], None: []},
    ),
    "semicolon_list": (lists.semicolon_list, {"a;; b": ["a", " b"], None: []}),
    "flatten_list_text": (
        lists.flatten_list_text,
        {"['Rock', 'Pop']": "Rock,Pop", "[]": "", " [x] ": "[x]", "[": "["},
    ),
    "lowest_age": (answers.lowest_age, {"18–25 ans": 18, "moins de 18": 18, "": None}),
    "daily_minutes": (
        answers.daily_minutes,
        {"2h": 120, "1h30": 90, "90 min": 90, "1 heure 30": 60, "1:30": 1},
    ),
    "preferred_minutes": (
        answers.preferred_minutes,
        {
            "De 1 minute 30 à 3 minutes": 2.25,
            "Moins de 1 minute 30": 0.75,
            "De 2 à 4 minutes": None,
        },
    ),
    "platform_names": (
        lambda col: answers.platform_names(col, col),
        {
            "Tune, Set / Beat ET Été": ["Tune", "Set", "Beat", "Été"],
            "Non": None,
            " , ": None,
        },
    ),
    "listening_hours": (
        answers.listening_hours,
        {
            "après-midi et la nuit": ["midi", "nuit"],
            "Toute la journee": ["Toute la journee"],
            "toute la journée": None,
        },
    ),
    "language_codes": (
        answers.language_codes,
        {"Français et Anglais": ["EN", "FR"], "Non": ["Pas de pref"], "Chinois": None},
    ),
    "job_sector": (
        answers.job_sector,
        {" Autre": "other", "SECTEUR PRIMAIRE (x)": "Primaire", "Arts ": "arts"},
    ),
}


def evaluate(spark, function, inputs, data_type="string"):
    df = create_local_df(spark, zip(inputs), f"value {data_type}")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, cases = CASES[name]
    cases = {None: None} | cases
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_very_long_strings_are_parsed_without_truncation(spark):
    num_items = 50_000
    assert (
        len(
            evaluate(
                spark, lists.list_items, ["[" + ", ".join(["'a'"] * num_items) + "]"]
            )[0]
        )
        == num_items
    )
    assert (
        len(evaluate(spark, lists.id_list, [",".join(map(str, range(num_items)))])[0])
        == num_items
    )
    assert evaluate(spark, text.name_groups, ["Ann " * num_items]) == [
        [("Ann " * num_items).strip()]
    ]
    assert evaluate(spark, text.keywords, ["word " * num_items + "last"]) == [
        ["word", "last"]
    ]


def test_unit_length_handles_extreme_values(spark):
    normalized = evaluate(
        spark,
        vectors.unit_length,
        [[3e200, -4e200], [3e-200, -4e-200], [0.0, 0.0]],
        "array<double>",
    )
    assert normalized == [
        pytest.approx([0.6, -0.8]),
        pytest.approx([0.6, -0.8]),
        [0.0, 0.0],
    ]


def test_is_complete_requires_finite_values_and_expected_size(spark):
    inputs = [[1.0, 0.0], [1.0], [1.0, math.nan], [1.0, -math.inf], [1.0, None], None]
    results = evaluate(
        spark, partial(vectors.is_complete, size=2), inputs, "array<double>"
    )
    assert list(map(bool, results)) == [True, False, False, False, False, False]
