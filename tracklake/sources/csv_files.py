"""Read and write CSV that is compatible with strict parsers and round-trips without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, treat backslashes as literals, and preserve whitespace around cells.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame,
    path: str,
    null_text: str = "",
    empty_text: str = '""',
    quote_all: bool = False,
) -> None:
    """Write UTF-8 CSV files, each with one header row, to a new directory. Quoting is minimal by default."""
    rows.write.options(
        **_CSV_OPTIONS, nullValue=null_text, emptyValue=empty_text, quoteAll=quote_all
    ).csv(path)


def read_csv(
    spark: SparkSession, paths: list[str], schema: StructType, null_text: str = ""
) -> DataFrame:
    """Read files written by ``write_csv``, including multiline cells."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=null_text)
        .csv(paths)
    )
