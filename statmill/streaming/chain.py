"""End-to-end pipeline: ingest API responses, publish snapshot events and build reports."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.times import as_utc, since_epoch, whole_seconds
from statmill.operators.selection import filter_equals
from statmill.plans.indicators.ingest import SnapshotStore
from statmill.plans.reports.defaults import (
    COUNTRY_CODE,
    END_YEAR,
    INDICATOR,
    PERIOD,
    SERIES_ID,
    START_YEAR,
)
from statmill.sources.inputs import append_input, read_input
from statmill.storage.scratch import new_scratch_path
from statmill.streaming.reports import SnapshotReports


def ingest_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    runs: int = 2,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    indicator: str = INDICATOR,
    country_code: str = COUNTRY_CODE,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Store each new snapshot, publish a queue event for it, and build reports from that event.

    Responses are processed in ``runs`` time intervals. The ``report`` column identifies each output
    row: ``announced`` for published keys, and ``stats``, ``series`` or ``best_year`` for the feed.
    """
    target = target or new_scratch_path(spark, "report-chain")
    store = SnapshotStore(spark, f"{target}/indicators")
    queue_dir = f"{target}/queue"
    reports = SnapshotReports(
        spark, f"{target}/reports", series_id, period, start_year, end_year
    )
    for responses in _split_by_request_time(
        read_input(spark, data_dir, "api_responses"), runs
    ):
        store.ingest(responses)
        snapshot_parts = store.parts.read()
        publish_snapshot_events(snapshot_parts, queue_dir)
        feed_parts = filter_equals(
            snapshot_parts, indicator=indicator, country_code=country_code
        )
        reports.follow(queue_dir, feed_parts, data_dir, batches=1)

    messages = read_input(spark, queue_dir, "queue_messages")
    stats = reports.stats.read()
    best_years = reports.best_years.read().filter(F.lit(not stats.isEmpty()))
    result = reports.series.read().selectExpr("'series' AS report", "*")
    for report in (
        stats.selectExpr("'stats' AS report", "*"),
        messages.selectExpr("'announced' AS report", "object_key").distinct(),
        best_years.selectExpr(
            "'best_year' AS report",
            "series_id",
            "best_year AS year",
            "max_value AS value",
        ),
    ):
        result = result.unionByName(report, allowMissingColumns=True)
    return result


def publish_snapshot_events(snapshots: DataFrame, queue_dir: str) -> None:
    """Publish an event for each snapshot not yet in the queue, regardless of when it was stored."""
    published = read_input(
        snapshots.sparkSession, queue_dir, "queue_messages", optional=True
    )
    unpublished_keys = (
        snapshots.select("object_key")
        .distinct()
        .join(published, "object_key", "left_anti")
    )
    now = as_utc(F.current_timestamp())
    fields = {"message_id": F.xxhash64("object_key"), "event_name": F.lit("created")}
    messages = unpublished_keys.withColumns(
        fields | {"sent_at": now, "received_at": now}
    )
    append_input(messages, queue_dir, "queue_messages")


def _split_by_request_time(
    responses: DataFrame, n_intervals: int
) -> Iterator[DataFrame]:
    """Split responses on whole-second ``requested_at`` boundaries, keeping each fetch intact."""
    epoch_seconds = since_epoch(whole_seconds(F.col("requested_at"))).cast("bigint")
    first, last = (
        bound or 0
        for bound in responses.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    boundaries = {
        first + (last + 1 - first) * i // n_intervals for i in range(n_intervals + 1)
    }
    for start, end in pairwise(sorted(boundaries)):
        yield responses.filter((epoch_seconds >= start) & (epoch_seconds < end))
