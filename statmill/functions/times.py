"""Helpers for ``timestamp_ntz`` values that represent UTC.

Spark's ``date_trunc``, ``date_format`` and ``to_timestamp`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmill.functions.text import collapse_white_space

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# File timestamp format used by index pages and manifests, e.g. "5/8/2025 8:30 AM".
LISTING_TIME_FORMAT = "M/d/yyyy h:mm a"


def time_literal(timestamp: datetime | str) -> Column:
    """Convert a datetime or ISO string to a literal. Naive values are treated as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def since_epoch(time: Column) -> Column:
    """Return the interval from the Unix epoch to ``time``. Cast it to bigint to get seconds."""
    return time - F.expr(EPOCH)


def whole_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return time - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), time) % 1)


def listing_time(text: Column | str) -> Column:
    """Parse a timestamp in the listing format, ignoring extra whitespace; null if it is invalid."""
    utc_text = F.concat(collapse_white_space(text), F.lit(" Z"))
    return as_utc(F.try_to_timestamp(utc_text, F.lit(f"{LISTING_TIME_FORMAT} X")))


def format_listing_time(time: Column) -> Column:
    """Format a timestamp in the listing format."""
    hour = F.hour(time)
    time_parts = (
        (hour + 11) % 12 + 1,
        F.minute(time),
        F.when(hour < 12, "AM").otherwise("PM"),
    )
    text = F.format_string(
        "%d/%d/%04d %d:%02d %s", F.month(time), F.day(time), F.year(time), *time_parts
    )
    return F.when(time.isNotNull(), text)


def snapshot_stamp(time: Column) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS``."""
    return F.translate(F.substring_index(time.cast("string"), ".", 1), " -:", "_")
