"""Parse and deduplicate raw observations, whose fields are padded and often malformed strings.

``cast_observations`` keeps every row, as the headline reports require. ``parse_observations`` keeps
only rows with a valid key, so that releases can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.numerals import is_integer, to_decimal
from statmill.operators.cleaning import cast_columns, trim_strings
from statmill.operators.ranking import partition_for_deduplication, latest_per_key

SERIES_YEAR = ["series_id", "year"]
OBSERVATION_KEY = [*SERIES_YEAR, "period"]
# Deduplication keeps the version of an observation that sorts highest by these columns.
PRECEDENCE = ["released_at", "received_at", "value"]

# The accepted year range and periods. Q05 holds the publisher's annual mean.
PLAUSIBLE_YEARS = (1900, 2099)
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
PERIODS = (*QUARTERS, "Q05")


def cast_observations(raw: DataFrame, verbatim: Sequence[str] = ()) -> DataFrame:
    """Trim all but the ``verbatim`` columns; cast ``year`` to int, ``value`` to double or NaN."""
    return cast_columns(trim_strings(raw, verbatim), {"year": "int", "value": "double"})


def _has_series_year() -> Column:
    return F.expr("trim(series_id) <> ''") & is_integer("year") & F.isnotnull(_year())


def _year() -> Column:
    return F.expr("try_cast(year AS int)")


def has_key() -> Column:
    """Check that a raw row has a non-blank series ID, a non-blank period and an integer year."""
    return _has_series_year() & F.expr("trim(period) <> ''")


def parse_series_years(raw: DataFrame) -> DataFrame:
    """Keep rows with a series ID and an integer year, and parse only those two columns."""
    return raw.filter(_has_series_year()).withColumns(
        {"series_id": F.trim("series_id"), "year": _year()}
    )


def parse_observations(raw: DataFrame) -> DataFrame:
    """Keep and parse the rows with a valid key. Non-decimal and NaN values become null.

    A missing ``received_at`` column is added as null, so that an update from the same release
    takes precedence.
    """
    if "received_at" not in raw.columns:
        raw = raw.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    return raw.filter(has_key()).withColumns(
        {
            "series_id": F.trim("series_id"),
            "year": _year(),
            "period": F.trim("period"),
            "value": to_decimal("value"),
        }
    )


def statements(*raw_tables: DataFrame) -> DataFrame:
    """Parse and union the tables, returning each observation version's key, value and timestamps."""
    df, *others = (
        parse_observations(raw).select(*OBSERVATION_KEY, *PRECEDENCE)
        for raw in raw_tables
    )
    for other in others:
        df = df.unionByName(other)
    return df


def current_statements(stated: DataFrame) -> DataFrame:
    """Return the latest version for each key. A null value marks a withdrawn observation."""
    return latest_per_key(stated, OBSERVATION_KEY, PRECEDENCE)


def get_current_observations(stated: DataFrame) -> DataFrame:
    """Apply ``current_statements`` to a full table in one shuffle, returning rows in key order."""
    return current_statements(
        partition_for_deduplication(stated, OBSERVATION_KEY, PRECEDENCE)
    )
