"""Query the download log. File contents are hashed at scan time and re-read only by ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.operators.joins import enrich_by_key
from statmill.operators.ranking import latest_per_key
from statmill.operators.selection import USABLE_PREDICATE, filter_fetched
from statmill.storage.scratch import broadcast_if_small, is_small

LISTED_FILE_KEY = ["page_id", "name"]
DOWNLOAD_ORDER = ["fetched_at", "download_id"]


def deduplicate_downloads(downloads: DataFrame, **digests: Column) -> DataFrame:
    """Return one row per download, replacing ``content`` with ``size`` and the named digests.

    The size and digests are null if the download is not usable.
    """
    metadata = {"size": F.octet_length("content").cast("bigint"), **digests}
    is_usable = F.expr(USABLE_PREDICATE)
    return (
        downloads.withColumns(
            {name: F.when(is_usable, value) for name, value in metadata.items()}
        )
        .drop("content")
        .distinct()
    )


def with_latest_download(entries: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add ``download_id`` and ``hash`` from each listed file's latest usable download, or nulls."""
    hashed = filter_fetched(downloads).select(
        *LISTED_FILE_KEY, "download_id", F.md5("content").alias("hash")
    )
    return enrich_by_key(
        entries,
        latest_per_key(hashed, LISTED_FILE_KEY, ["download_id"]),
        LISTED_FILE_KEY,
    )


def filter_downloads_by_pages(downloads: DataFrame, pages: DataFrame) -> DataFrame:
    """Prefilter downloads to the ``page_id`` values in ``pages`` before any content is hashed.

    The minimum ID is pushed down to the Parquet reader to skip the old part of the log. If the IDs
    are too many to broadcast, only that lower bound applies: hashing is cheaper than shuffling.
    """
    page_ids = pages.select("page_id").distinct()
    can_broadcast, min_page_id = page_ids.agg(
        is_small(page_ids), F.min("page_id")
    ).first()
    recent = downloads.filter(F.col("page_id") >= F.lit(min_page_id))
    return (
        recent.join(F.broadcast(page_ids), "page_id", "left_semi")
        if can_broadcast
        else recent
    )


def get_downloaded_objects(downloads: DataFrame, selected: DataFrame) -> DataFrame:
    """Look up ``fetched_at`` and ``content`` by ``download_id`` for each selected object key."""
    lookup = broadcast_if_small(selected.select("download_id", "object_key"))
    matched = downloads.select("download_id", "fetched_at", "content").join(
        lookup, "download_id"
    )
    return latest_per_key(matched, ["object_key"], ["download_id"]).drop("download_id")
