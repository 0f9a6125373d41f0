"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
import zlib
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import tracklake.llm
from tracklake.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 ?!",
    "a\x00b \U0001f9a9 漢字 ÉCOLE École e\u0301 \u00a0\u2028 straße",
    "same " * 3000,
    "y" * 3000,
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def invented_words(rng, count):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(count)
    ]


@cache
def long_text():
    """Return a text well above the byte limit of a slice, so that it is processed in its own batch."""
    rng = random.Random(99)
    return " ".join(rng.choices(invented_words(rng, 2000), k=170_000))


def odd_rows(first_id=1000):
    """Return rows covering the edge-case texts, a very long text, a duplicate row, an id collision and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text()], first_id))
    duplicate_id = first_id + 100
    shared_id = first_id + 101
    return [
        *rows,
        *[(duplicate_id, "said twice over")] * 2,
        (shared_id, "one text"),
        (shared_id, "another"),
        (None, "no id here"),
    ]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_local_df(spark, rows, schema)


def with_extra_columns(df, *names):
    """Add a constant column for each name, plus columns that expose helper-column collisions and quoting bugs."""
    extra_columns = [*names, "_source", "_0", "row", "a.b"]
    return df.selectExpr("*", *[f"'kept' AS `{name}`" for name in extra_columns])


def assert_extra_columns_preserved(df):
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert {"_source", "_0", "row", "a.b"} <= set(df.columns)


def read_sample_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_fold_index(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def write_with_modified_holdout(spark, data_dir, output_dir, table, fold, **overrides):
    """Copy documents and labels, overriding columns of ``table`` in the held-out ``fold``: (num_folds, fold_index)."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % fold[0] == fold[1]
    updates = {
        name: F.when(is_held_out, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    for name in ("documents", "labels"):
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        (df.withColumns(updates) if name == table else df).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def run_corpus_sql(data_dir, query_name):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(
            (
                Path(tracklake.llm.__file__).parent / "sql" / f"{query_name}.sql"
            ).read_text()
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
