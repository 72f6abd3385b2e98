"""Streaming jobs that monitor downloads. Content sizes and hashes are computed at scan time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.functions.objects import content_hash
from statmill.operators.changes import FILE_KEYS, classify_changes
from statmill.operators.ranking import latest_per_key
from statmill.operators.selection import (
    SUCCEEDED_PREDICATE,
    filter_fetched,
    filter_suffix,
)
from statmill.sources.downloads import DOWNLOAD_ORDER, LISTED_FILE_KEY
from statmill.sources.inputs import read_input
from statmill.sources.listings import MIRRORED_SUFFIXES, extract_page_links
from statmill.storage.scratch import new_scratch_path
from statmill.storage.tables import KeyedTable
from statmill.streaming.runner import DEFAULT_BATCHES, StreamRunner, deduplicate_stream
from statmill.streaming.views import maintain_view

FILE_STATE_SCHEMA = """
    directory string, name string, hash string, fetched_at timestamp_ntz, n_contents bigint,
    action string
"""
HEALTH_SCHEMA = """
    window_start timestamp_ntz, n_attempts bigint, n_failed bigint, n_forbidden bigint,
    n_empty bigint, total_bytes bigint
"""
ALERT_SCHEMA = "page_id bigint, name string, directory string, listed_at timestamp_ntz"


def stream_file_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track each file's latest hash, distinct content count and change status against the store."""
    target = target or new_scratch_path(spark, "file-stream")
    runner = StreamRunner(spark, data_dir, target, batches)
    objects = read_input(spark, data_dir, "store_objects")

    def deduplicate_by_content(downloads: DataFrame) -> DataFrame:
        return latest_per_key(downloads, [*FILE_KEYS, "content_id"], DOWNLOAD_ORDER)

    def compute_file_states(downloads: DataFrame) -> DataFrame:
        files = downloads.groupBy(*FILE_KEYS).agg(
            F.max(F.struct(*DOWNLOAD_ORDER, "hash")).alias("latest"),
            F.count_distinct("content_id").alias("n_contents"),
        )
        return classify_changes(
            files.select(*FILE_KEYS, "latest.*", "n_contents"), objects
        )

    hashed_downloads = filter_fetched(runner.read("downloads")).select(
        *FILE_KEYS,
        *DOWNLOAD_ORDER,
        content_hash("content"),
        F.md5("content").alias("hash"),
    )
    view = KeyedTable(spark, f"{target}/file_states", FILE_KEYS, FILE_STATE_SCHEMA)
    return maintain_view(
        runner, hashed_downloads, view, deduplicate_by_content, compute_file_states
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Count failed, forbidden and empty downloads in sliding windows to detect blocked access."""
    target = target or new_scratch_path(spark, "health-stream")
    runner = StreamRunner(spark, data_dir, target, batches, state_partitions)
    table = KeyedTable(spark, f"{target}/fetch_health", ["window_start"], HEALTH_SCHEMA)
    attempts = runner.read("downloads").selectExpr(
        *DOWNLOAD_ORDER,
        "http_status",
        f"if({SUCCEEDED_PREDICATE}, coalesce(octet_length(content), 0), NULL) AS size",
    )
    health_metrics = (
        deduplicate_stream(attempts, "download_id")
        .groupBy(F.window("fetched_at", window, slide).start.alias("window_start"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.expr("count_if(size IS NULL) AS n_failed"),
            F.expr("count_if(http_status = 403) AS n_forbidden"),
            F.expr("count_if(size = 0) AS n_empty"),
            F.expr("sum(coalesce(size, 0)) AS total_bytes"),
        )
    )
    return runner.drain_into(health_metrics, table)


def stream_missed_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
    limit_minutes: int = 15,
) -> DataFrame:
    """Alert on files that were not fetched within ``limit_minutes`` of being listed.

    Alerts depend only on event time. If the record of an on-time download arrives after its
    listing, the alert is retracted, no matter how late the record is.
    """
    target = target or new_scratch_path(spark, "alert-stream")
    runner = StreamRunner(spark, data_dir, target, batches)
    pages, downloads = run_concurrently(
        spark,
        lambda: runner.read("listing_pages"),
        lambda: runner.read("downloads"),
    )
    listings = filter_suffix(extract_page_links(pages), "name", suffixes).selectExpr(
        *LISTED_FILE_KEY, "directory", "fetched_at AS listed_at"
    )
    successful_downloads = filter_fetched(downloads).select(
        *LISTED_FILE_KEY, "fetched_at"
    )

    def find_missed_downloads(events: DataFrame) -> DataFrame:
        listed = events.filter("listed_at IS NOT NULL").alias("listed")
        fetched = events.filter("fetched_at IS NOT NULL").alias("fetched")
        deadline = F.col("listed.listed_at") + F.make_dt_interval(
            mins=F.lit(limit_minutes)
        )
        same_file = F.expr(
            "listed.page_id = fetched.page_id AND listed.name = fetched.name"
        )
        is_on_time = F.col("fetched.fetched_at").between(
            F.col("listed.listed_at"), deadline
        )
        return listed.join(fetched, same_file & is_on_time, "left_anti").distinct()

    events = listings.unionByName(successful_downloads, allowMissingColumns=True)
    alerts = KeyedTable(spark, f"{target}/alerts", LISTED_FILE_KEY, ALERT_SCHEMA)
    return maintain_view(
        runner, events, alerts, lambda df: df.distinct(), find_missed_downloads
    )
