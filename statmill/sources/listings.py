"""Parse file entries from HTML directory listings.

A page lists its files inside its first ``<pre>`` element, one per line::

    5/8/2025  8:30 AM    102 <A HREF="/pub/ab/ab.txt">ab.txt</A><br>

A page truncated before ``</pre>`` yields no entries, so that an incomplete transfer is not mistaken
for the deletion of the remaining files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.numerals import to_integer
from statmill.functions.text import collapse_white_space, decode_entities
from statmill.functions.times import listing_time
from statmill.operators.joins import filter_by_keys
from statmill.operators.ranking import latest_per_key
from statmill.operators.selection import SUCCEEDED_PREDICATE, filter_suffix

PAGE_ORDER = ["fetched_at", "page_id"]

# Suffixes of the files that are mirrored by default.
MIRRORED_SUFFIXES = (".txt", ".Current", ".AllData")
PARENT_LINK = "[To Parent Directory]"

PRE_BLOCK_PATTERN = r"(?i)<pre(?:\s[^>]*+)?>((?:[^<]++|<(?!/pre\s*>))*+)</pre"
LINK_END_PATTERN = r"(?i)</a\s*>"
# The patterns below parse a *chunk*: a link without its end tag, plus all text since the previous
# link. LINK_PATTERN captures the href, in any quoting style, and the link text.
LINK_PATTERN = (
    r"(?is)<a\s(?:[^>]*?\s)??href\s*=\s*"
    r"""["']?((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)[^>]*+>(.*)"""
)
LINE_BEFORE_LINK_PATTERN = r"(?is)\A(?:.*<br\s*/?>)?(.*?)<a\s"
TAG_PATTERN = r"<[^<>]*+>"
TIMESTAMP_PATTERN = r"(?i)(?<!\S)\d+/\d+/\d+ \d+:\d+ [AP]M"


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract ``position``, ``name`` and ``chunk`` for file links on successfully fetched pages."""
    chunks = F.split(F.regexp_extract("html", PRE_BLOCK_PATTERN, 1), LINK_END_PATTERN)
    return (
        pages.filter(SUCCEEDED_PREDICATE)
        .select(
            "directory", *PAGE_ORDER, F.posexplode(chunks).alias("position", "chunk")
        )
        .withColumn(
            "name",
            F.regexp_replace(
                F.regexp_extract("chunk", LINK_PATTERN, 2), TAG_PATTERN, ""
            ),
        )
        .withColumn("name", decode_entities(F.col("name")))
        .filter(~F.col("name").isin("", PARENT_LINK))
    )


def parse_listing(pages: DataFrame) -> DataFrame:
    """Return one row per page and file ``name``, with its ``uri``, ``size`` and ``last_modified``.

    For duplicate names, the last entry is kept. A missing or malformed size or date is null.
    """
    entries = latest_per_key(
        extract_page_links(pages), ["page_id", "name"], ["position"]
    )
    line_prefix = collapse_white_space(
        F.regexp_extract("chunk", LINE_BEFORE_LINK_PATTERN, 1)
    )
    return entries.withColumn("line", line_prefix).select(
        "page_id",
        "directory",
        "fetched_at",
        "name",
        F.regexp_extract("chunk", LINK_PATTERN, 1).alias("uri"),
        to_integer(F.substring_index("line", " ", -1), "bigint").alias("size"),
        listing_time(F.regexp_extract("line", TIMESTAMP_PATTERN, 0)).alias(
            "last_modified"
        ),
    )


def get_entries_to_mirror(
    pages: DataFrame, suffixes: Sequence[str] = MIRRORED_SUFFIXES
) -> DataFrame:
    """Return the listing entries whose file name ends with one of ``suffixes``."""
    return filter_suffix(parse_listing(pages), "name", suffixes)


def get_latest_page_ids(pages: DataFrame) -> DataFrame:
    """Return each directory's latest ``page_id``, even if the fetch failed. No HTML is read."""
    return latest_per_key(pages, ["directory"], PAGE_ORDER).select("page_id")


def get_current_entries(
    pages: DataFrame, suffixes: Sequence[str] = MIRRORED_SUFFIXES
) -> DataFrame:
    """Return entries to mirror from each directory's latest page, with no fallback to older ones."""
    return get_entries_to_mirror(
        filter_by_keys(pages, get_latest_page_ids(pages)), suffixes
    )
