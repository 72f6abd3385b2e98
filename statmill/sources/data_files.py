"""Parse tab-separated data files stored in a table's binary ``content`` column.

Every file has its own header, with padded names in any order, so column positions are resolved per
file. Spark's CSV reader would apply one file's header to all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.text import collapse_white_space, first_line, text_lines
from statmill.operators.cleaning import with_column_once
from statmill.operators.selection import filter_suffix

# Suffixes of files with the recent years and files with the full history.
CURRENT_SUFFIX = ".Current"
HISTORY_SUFFIX = ".AllData"

REQUIRED_COLUMNS = ("series_id", "year", "period", "value")
KNOWN_COLUMNS = (*REQUIRED_COLUMNS, "footnote_codes")


def filter_data_files(
    objects: DataFrame, suffixes: Sequence[str] = (CURRENT_SUFFIX, HISTORY_SUFFIX)
) -> DataFrame:
    """Keep the objects whose ``object_key`` ends with a data file suffix."""
    return filter_suffix(objects, "object_key", suffixes)


def header_fields() -> Column:
    """Split the first line of ``content`` into raw fields. An empty line gives an empty array."""
    return F.regexp_extract_all(
        first_line(F.col("content")), F.lit(r"(?:\A(?!\z)|(?<=\t))[^\t]*"), 0
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Add the normalized ``header`` names and a ``rejection`` reason, null for valid headers."""
    header = F.col("header")
    missing = F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)
    rejection_reason = F.when(
        F.size(missing) > 0,
        F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")),
    ).when(F.size(F.array_distinct(header)) < F.size(header), "repeated column name")
    column_names = F.transform(
        header_fields(), lambda field: collapse_white_space(field)
    )
    return with_column_once(files, "header", column_names).withColumn(
        "rejection", rejection_reason
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return ``object_key``, ``header`` and ``rejection`` for files that fail header validation."""
    rejected = validate_headers(files).filter("rejection IS NOT NULL")
    return rejected.select("object_key", "header", "rejection")


def parse_data_files(files: DataFrame) -> DataFrame:
    """Parse files with valid headers into raw observations, each with its ``object_key``.

    Every non-empty line after the header is a row. Empty and missing fields are null.
    """
    # A column missing from the file gets index -1, for which ``get`` returns null.
    indexes = [
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in KNOWN_COLUMNS
    ]
    lines = (
        validate_headers(files)
        .filter("rejection IS NULL")
        .selectExpr("object_key", "content", *indexes)
        .select(
            "object_key",
            *KNOWN_COLUMNS,
            F.posexplode(text_lines(F.col("content"))).alias("line_no", "line"),
        )
        .filter("line_no > 0 AND line <> ''")
    )
    return lines.withColumn("fields", F.split("line", "\t")).selectExpr(
        "object_key",
        *(f"nullif(get(fields, {name}), '') AS {name}" for name in KNOWN_COLUMNS),
    )
