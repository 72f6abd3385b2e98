"""Row filters and projections."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.text import ends_with_any

# A request failed if its HTTP status is null or at least 400.
SUCCEEDED_PREDICATE = "(http_status IS NOT NULL AND http_status < 400)"
# A download is usable if it succeeded and has non-empty content.
USABLE_PREDICATE = (
    f"({SUCCEEDED_PREDICATE} AND content IS NOT NULL AND octet_length(content) > 0)"
)


def filter_range(
    df: DataFrame, column: str, lower_bound: Any, upper_bound: Any
) -> DataFrame:
    """Keep the rows whose ``column`` is between ``lower_bound`` and ``upper_bound``, inclusive."""
    return df.filter(F.col(column).between(lower_bound, upper_bound))


def filter_equals(df: DataFrame, **values: Any) -> DataFrame:
    """Keep the rows in which every named column exactly equals the given value."""
    for column, value in values.items():
        df = df.filter(F.col(column) == value)
    return df


def filter_suffix(df: DataFrame, column: str, suffixes: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``column`` ends with one of the suffixes (case-sensitive)."""
    return df.filter(ends_with_any(column, suffixes))


def filter_fetched(downloads: DataFrame) -> DataFrame:
    """Keep the successful downloads with non-empty content."""
    return downloads.filter(USABLE_PREDICATE)


def select_and_rename(
    df: DataFrame, columns: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Select ``columns`` as is and those in ``aliases`` renamed, to avoid name conflicts in joins."""
    return df.select(*columns, *(F.col(old).alias(new) for old, new in aliases.items()))
