"""Parse landed CSV price files line by line, so a malformed line does not fail the whole file."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

from marketframe.functions.numeric import finite_or_null
from marketframe.sources.landed import BAR_VALUES

# CSV field names and types, in file order.
LINE_SCHEMA = {"bar_date": "date"} | dict.fromkeys(BAR_VALUES, "double")

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER_START = "Date,"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2},"
# After the date, each field is a plain decimal or a missing-value marker (null, NaN or empty).
VALUES_PATTERN = r"^[^,]*(?:,(?:-?[0-9]+(?:\.[0-9]+)?|null|NaN|))*\z"

# Split files into chunks of this many lines so that large files are distributed across tasks.
PIECE_LINES = 5_000


def parse_lines(price_files: DataFrame) -> DataFrame:
    """Return each data line's file, ``line_no``, ``line_text`` and any rejection ``reason``."""
    text = col("line_text")
    fields = split(text, ",")
    has_valid_date = (
        text.rlike(DATE_PATTERN) & get(fields, 0).try_cast("date").isNotNull()
    )
    reason = (
        when(size(fields) != len(LINE_SCHEMA), "field_count")
        .when(~has_valid_date, "bad_date")
        .when(~text.rlike(VALUES_PATTERN), "bad_number")
    )
    lines = _explode_lines(price_files).filter(
        (text != "") & ~text.startswith(HEADER_START)
    )
    return lines.withColumn("reason", reason)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation."""
    rejected = lines.filter(col("reason").isNotNull())
    return rejected.select("file_id", "line_no", "reason", "line_text")


def lines_to_bars(lines: DataFrame) -> DataFrame:
    """Convert valid parsed lines to bars, trimming and uppercasing the tickers."""
    valid = lines.filter(col("reason").isNull()).withColumn(
        "fields", split("line_text", ",")
    )
    symbol = translate(trim("ticker"), string.ascii_lowercase, string.ascii_uppercase)
    values = []
    for index, (name, spark_type) in enumerate(LINE_SCHEMA.items()):
        value = get("fields", index).try_cast(spark_type)
        values.append(
            (finite_or_null(value) if spark_type == "double" else value).alias(name)
        )
    return valid.select(
        symbol.alias("symbol"), *values, "file_id", "fetched_at", "line_no"
    )


def _explode_lines(price_files: DataFrame) -> DataFrame:
    file_cols = ("file_id", "ticker", "fetched_at")
    lines = split(regexp_replace("body", f"^{BYTE_ORDER_MARK}", ""), "\n")
    chunk_starts = sequence(lit(1), array_size("lines"), lit(PIECE_LINES))
    chunk_array = transform(
        chunk_starts, lambda start: F.slice("lines", start, PIECE_LINES)
    )
    chunks = (
        price_files.withColumn("lines", lines)
        .select(*file_cols, posexplode_outer(chunk_array).alias("piece", "lines"))
        .repartition("file_id", "piece")
    )
    return chunks.select(
        *file_cols, "piece", posexplode("lines").alias("index", "raw")
    ).select(
        *file_cols,
        (col("piece") * PIECE_LINES + col("index") + 1).alias("line_no"),
        regexp_replace("raw", r"\r\z", "").alias("line_text"),
    )
