"""Split delivered CSV files into numbered records.

An unquoted CRLF, LF or CR terminates a record. A quote opens a quoted cell only as the cell's first character, so a
stray quote corrupts only its own record, while an unclosed quoted cell extends to the end of the file. Records retain
their exact text, including any byte order mark (BOM) but excluding the line terminator.

Files stored as a single column value are split with a regex. Files in a directory can be arbitrarily large, and
Spark's multiline CSV reader would use a single task for each. They are instead read as lines, with one task per
block. Whether a line ends inside quotes depends only on its text and on whether it started inside quotes: each line
preserves, toggles or resets the quote state. The state at the start of a line therefore follows from the last reset
and the number of toggles since, both of which are running aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import collect_in_order
from tracklake.operators.ordering import (
    has_skewed_group,
    max_before,
    with_running_aggregates,
    sum_before,
)
from tracklake.session import prepare_lookup, materialize, materialize_with_metrics

_BOM = "\ufeff"
_OPEN_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_CELL_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = (
    rf"(?!\z)((?:\A{_BOM})?+{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r\n|[\r\n]|\z)"
)
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_OPEN_CELL_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_CELL_PATTERN}\z'
)
_LINE_PATTERN = r"(?!\z)[^\r\n]*+(?:\r\n|[\r\n]|\z)"

_FILE_KEY = ["file_name"]
_LINE_ORDER = ["block", "line", "piece"]


def detect_content_error(content: Column) -> Column:
    """Return an error code if the file content is missing or is not valid UTF-8, otherwise null."""
    return F.when(content.isNull(), "no_content").when(
        ~F.is_valid_utf8(content.cast("string")), "not_utf8"
    )


def cut_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into ``record_no`` and ``csv_record``. Unreadable files produce no rows."""
    text = F.try_validate_utf8(F.col("content").cast("string"))
    records = F.posexplode(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)).alias(
        "record_no", "csv_record"
    )
    return (
        files.select("*", records)
        .drop("content")
        .withColumn("record_no", F.col("record_no").cast("bigint"))
    )


def read_records(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return a directory's records (``file_name``, ``record_no``, ``csv_record``) and its unreadable files."""
    lines, file_errors = _exact_lines(spark, input_dir)
    opens_quote = F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    quote_stays_open = F.concat(F.lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN)
    quote_flags = {
        "opens": opens_quote.cast("int"),
        "stays_open": quote_stays_open.cast("int"),
    }
    lines, metrics = materialize_with_metrics(lines.withColumns(quote_flags))
    is_skewed = has_skewed_group(lines, _FILE_KEY, metrics["rows"])

    toggles_state = (F.col("opens") > F.col("stays_open")).cast("int")
    lines = with_running_aggregates(
        lines, _FILE_KEY, _LINE_ORDER, {"flips": sum_before(toggles_state)}, is_skewed
    )
    parity_offset = F.struct(
        *_LINE_ORDER, (F.col("opens") + F.col("flips")).alias("offset")
    )
    last_reset = max_before(
        F.when(F.col("opens") == F.col("stays_open"), parity_offset)
    )
    lines = with_running_aggregates(
        lines, _FILE_KEY, _LINE_ORDER, {"forced": last_reset}, is_skewed
    )

    starts_in_quotes = (F.col("flips") + F.coalesce("forced.offset", F.lit(0))) % 2 == 1
    ends_record = 1 - F.when(starts_in_quotes, F.col("stays_open")).otherwise(
        F.col("opens")
    )
    line_text = F.when(
        ends_record == 1, F.regexp_replace("value", r"[\r\n]", "")
    ).otherwise(F.col("value"))
    record_text = F.array_join(
        collect_in_order(F.concat("mark", line_text), *_LINE_ORDER), ""
    )
    numbered = with_running_aggregates(
        lines, _FILE_KEY, _LINE_ORDER, {"record_no": sum_before(ends_record)}, is_skewed
    )
    return (
        numbered.groupBy(*_FILE_KEY, "record_no").agg(record_text.alias("csv_record")),
        file_errors,
    )


def _exact_lines(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the lines of readable files (with terminators, and any BOM in ``mark``) and the unreadable files.

    Spark's reader strips the BOM and does not report a missing final newline, so both are inferred from the file size.
    """
    raw_lines = materialize(
        spark.read.text(input_dir, lineSep="\n").select(
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            "_metadata.file_size",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            "value",
        )
    )
    position = F.struct("block", "line")
    file_stats = prepare_lookup(
        raw_lines.groupBy(*_FILE_KEY).agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            (F.max("file_size") - F.sum(F.octet_length("value") + 1)).alias(
                "unseen_bytes"
            ),
            F.max(detect_content_error(F.col("value"))).alias("problem"),
        )
    )
    has_bom = (position == F.col("first")) & (F.col("unseen_bytes") > 0)
    is_unterminated = (position == F.col("last")) & (
        F.col("unseen_bytes") % len(_BOM.encode()) != 0
    )
    full_line = F.when(is_unterminated, F.col("value")).otherwise(
        F.concat("value", F.lit("\n"))
    )
    lines = raw_lines.join(
        file_stats.filter(F.col("problem").isNull()), _FILE_KEY
    ).select(
        *_FILE_KEY,
        "block",
        "line",
        has_bom.alias("marked"),
        F.posexplode(F.regexp_extract_all(full_line, F.lit(_LINE_PATTERN), 0)).alias(
            "piece", "value"
        ),
    )
    bom_prefix = F.when(F.col("marked") & (F.col("piece") == 0), _BOM).otherwise("")
    return (
        lines.withColumn("mark", bom_prefix),
        file_stats.select(*_FILE_KEY, "problem").dropna(),
    )
