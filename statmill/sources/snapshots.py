"""Snapshots: JSON arrays of ``{"year", "value", "country"}`` records, stored per feed.

A *feed* is one indicator for one country. Its latest snapshot is determined by modification time,
not by the timestamp in the file name, with ties broken by the greatest object key. A *figure* is
the maximum value for a year within a snapshot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.errors import MissingInputError
from statmill.functions.documents import parse_records
from statmill.functions.numerals import to_integer
from statmill.functions.times import snapshot_stamp
from statmill.operators.ranking import latest_per_key
from statmill.operators.selection import filter_equals

FEED_KEY = ["indicator", "country_code"]
SNAPSHOT_ORDER = ["last_modified", "object_key"]

RAW_RECORD_SCHEMA = "year string, value string, country string"
KEY_FORMAT = "%1$s_data/%2$s/%1$s_data_%3$s.json"
KEY_PATTERN = r"\A([^/]+)_data/([^/]+)/\1_data_\d{8}_\d{6}\.json\z"


def snapshot_key(taken_at: Column) -> Column:
    """Build the snapshot ``object_key`` from the row's feed and the given timestamp."""
    return F.format_string(KEY_FORMAT, *FEED_KEY, snapshot_stamp(taken_at)).alias(
        "object_key"
    )


def cast_record_fields(
    year: Column | str, value: Column | str, country: Column | str
) -> list[Column]:
    """Cast a record's raw string fields. A non-integer year or value becomes null."""
    return [
        to_integer(year).alias("year"),
        to_integer(value, "bigint").alias("value"),
        F.trim(country).alias("country"),
    ]


def parse_raw_records() -> Column:
    """Parse ``body`` into records of strings; null unless it is a valid JSON array of objects."""
    return parse_records("body", RAW_RECORD_SCHEMA)


def explode_snapshot_records(
    snapshots: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Return one row per record, replacing ``body`` with ``year``, ``value`` and ``country``.

    With ``keep_empty``, a snapshot without records produces one row with null record fields.
    """
    metadata_columns = snapshots.drop("body").columns
    unnest = F.inline_outer if keep_empty else F.inline
    records = snapshots.select(*metadata_columns, unnest(parse_raw_records()))
    return records.select(
        *metadata_columns, *cast_record_fields("year", "value", "country")
    )


def with_figures(snapshots: DataFrame) -> DataFrame:
    """Replace ``body`` with ``figures``, a year-to-value map that is null if parsing fails."""
    pairs = F.transform(
        parse_raw_records(),
        lambda record: F.struct(
            *cast_record_fields(record.year, record.value, record.country)[:2]
        ),
    )
    non_null_pairs = F.filter(
        pairs, lambda pair: pair.year.isNotNull() & pair.value.isNotNull()
    )
    max_per_year = F.expr(
        "filter(_sorted, (pair, i) -> NOT pair.year <=> get(_sorted, i + 1).year)"
    )
    return (
        snapshots.withColumn("_sorted", F.sort_array(non_null_pairs))
        .withColumn("figures", F.map_from_entries(max_per_year))
        .drop("body", "_sorted")
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each feed, even if its body is malformed."""
    return latest_per_key(snapshots, FEED_KEY, SNAPSHOT_ORDER)


def get_current_figures(snapshots: DataFrame) -> DataFrame:
    """Return one row per feed and ``year`` with the ``value`` from the feed's latest snapshot."""
    figures = with_figures(get_latest_snapshots(snapshots))
    return figures.select(
        *FEED_KEY, F.explode_outer("figures").alias("year", "value")
    ).dropna()


def get_latest_feed_snapshot(
    snapshots: DataFrame, indicator: str, country_code: str
) -> DataFrame:
    """Return the latest snapshot of one feed. Raises ``MissingInputError`` if the feed has none.

    The object key is looked up first, without reading ``body``, then pushed down as a scan filter.
    """
    feed_snapshots = filter_equals(
        snapshots, indicator=indicator, country_code=country_code
    )
    latest = (
        feed_snapshots.select(*SNAPSHOT_ORDER)
        .orderBy(*SNAPSHOT_ORDER, ascending=False)
        .first()
    )
    if latest is None:
        raise MissingInputError(
            f"The feed ({indicator}, {country_code}) has no snapshot."
        )
    return filter_equals(feed_snapshots, object_key=latest.object_key)


def filter_object_created_events(messages: DataFrame) -> DataFrame:
    """Filter queue messages to object-created events with a non-null object key."""
    return messages.filter("event_name = 'created' AND object_key IS NOT NULL")
