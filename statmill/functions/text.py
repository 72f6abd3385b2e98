"""Text helpers for file contents, file names and column headers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the same whitespace as ``str.split``, so that headers are normalized consistently whether
# they are column names or cell values.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def collapse_white_space(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " "))


def ends_with_any(text: Column | str, suffixes: Sequence[str]) -> Column:
    """Check whether the text ends with any suffix. Case-sensitive; ``""`` matches any text."""
    conditions = (F.endswith(text, F.lit(suffix)) for suffix in suffixes)
    return reduce(operator.or_, conditions, F.lit(False))


def utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD instead of raising an error."""
    return F.make_valid_utf8(content.cast("string"))


def text_lines(content: Column) -> Column:
    """Decode UTF-8 bytes and split the text into lines on LF or CRLF."""
    return F.split(utf8_text(content), r"\r?\n")


def first_line(content: Column) -> Column:
    """Return the first line of UTF-8 bytes, without a byte-order mark or line terminator."""
    line_pattern = rf"\A{BYTE_ORDER_MARK}?+([^\n]*?)(?:\r?\n|\z)"
    text = content.cast("string")
    line_end = F.instr(text, "\n")
    head = F.when(line_end > 0, F.left(text, line_end)).otherwise(text)
    return F.regexp_extract(F.make_valid_utf8(head), line_pattern, 1)


def decode_entities(html: Column) -> Column:
    """Decode named and numeric HTML entities, such as ``&amp;`` and ``&#233;``."""
    # Commons Text ships with Spark. It supports the HTML 4 entities, which do not include &apos;.
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.replace(html, F.lit("&apos;"), F.lit("&#39;")),
    )
    return F.coalesce(F.when(html.contains("&"), decoded), html)
