"""Reports on the source's listing and transfer history, built from the page and download logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.objects import content_hash
from statmill.functions.text import ends_with_any
from statmill.operators.changes import FILE_KEYS
from statmill.operators.joins import enrich_by_key
from statmill.operators.selection import (
    SUCCEEDED_PREDICATE,
    filter_fetched,
    filter_suffix,
)
from statmill.operators.sequences import collapse_runs, with_previous
from statmill.sources.downloads import (
    DOWNLOAD_ORDER,
    LISTED_FILE_KEY,
    deduplicate_downloads,
)
from statmill.sources.inputs import read_input
from statmill.sources.listings import (
    PAGE_ORDER,
    MIRRORED_SUFFIXES,
    extract_page_links,
    parse_listing,
    get_entries_to_mirror,
)


def parse_listings(
    spark: SparkSession, data_dir: str, *, suffixes: Sequence[str] = MIRRORED_SUFFIXES
) -> DataFrame:
    """Extract each listed file's name, link, size and date, and flag those matching ``suffixes``."""
    entries = parse_listing(read_input(spark, data_dir, "listing_pages"))
    return entries.drop("fetched_at").withColumn(
        "wanted", ends_with_any("name", suffixes)
    )


def fetch_outcomes(
    spark: SparkSession, data_dir: str, *, suffixes: Sequence[str] = MIRRORED_SUFFIXES
) -> DataFrame:
    """Report the download outcome of every file that a run should have fetched.

    The outcome is ``not_tried``, ``failed``, ``empty``, ``size_mismatch`` if the payload size
    differs from the listed size, or ``fetched``.
    """
    entries = get_entries_to_mirror(
        read_input(spark, data_dir, "listing_pages"), suffixes
    )
    attempts = deduplicate_downloads(
        read_input(spark, data_dir, "downloads"), hash=F.md5("content")
    )
    attempt_stats = attempts.groupBy(*LISTED_FILE_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.bool_or(F.expr(SUCCEEDED_PREDICATE)).alias("answered"),
        F.expr(
            "max(struct(download_id, size, hash)) FILTER (WHERE hash IS NOT NULL) AS payload"
        ),
    )
    return enrich_by_key(entries, attempt_stats, LISTED_FILE_KEY).selectExpr(
        *LISTED_FILE_KEY,
        "coalesce(n_attempts, 0) AS n_attempts",
        """CASE WHEN answered IS NULL THEN 'not_tried'
                WHEN NOT answered THEN 'failed'
                WHEN payload IS NULL THEN 'empty'
                WHEN payload.size <> size THEN 'size_mismatch'
                ELSE 'fetched' END AS outcome""",
        "payload.size",
        "payload.hash",
    )


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's numbered content versions with their validity intervals."""
    fetched = filter_fetched(read_input(spark, data_dir, "downloads"))
    attempts = deduplicate_downloads(
        fetched, hash=F.md5("content"), content_id=content_hash("content")
    )
    download_counts = attempts.drop("page_id", "http_status").withColumn(
        "n_downloads", F.lit(1)
    )
    versions = collapse_runs(
        download_counts, FILE_KEYS, DOWNLOAD_ORDER, "content_id", sums=["n_downloads"]
    )
    return versions.selectExpr(
        *FILE_KEYS,
        "run AS version",
        "hash",
        "size",
        "fetched_at AS valid_from",
        "valid_to",
        "n_downloads",
    )


def source_outages(
    spark: SparkSession, data_dir: str, *, suffixes: Sequence[str] = MIRRORED_SUFFIXES
) -> DataFrame:
    """Find the intervals in which a directory's pages failed or listed no matching files."""
    pages = read_input(spark, data_dir, "listing_pages")
    matching_links = filter_suffix(extract_page_links(pages), "name", suffixes)
    usable_pages = matching_links.select(
        "page_id", F.lit(True).alias("usable")
    ).distinct()
    page_counts = pages.selectExpr(
        "directory",
        *PAGE_ORDER,
        "1 AS n_pages",
        "int(http_status <=> 403) AS n_forbidden",
    )
    intervals = collapse_runs(
        enrich_by_key(page_counts, usable_pages, ["page_id"]),
        ["directory"],
        PAGE_ORDER,
        "usable",
        sums=["n_pages", "n_forbidden"],
    )
    return intervals.filter("usable IS NULL").selectExpr(
        "directory",
        "page_id AS first_page_id",
        "fetched_at AS started_at",
        "n_pages",
        "n_forbidden",
        "valid_to AS recovered_at",
    )


def daily_transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate downloads by day, including redundant downloads of unchanged content."""
    downloads = read_input(spark, data_dir, "downloads")
    attempts = deduplicate_downloads(downloads, content_id=content_hash("content"))
    with_previous_hash = with_previous(
        attempts, FILE_KEYS, DOWNLOAD_ORDER, {"known_id": "content_id"}
    )
    return with_previous_hash.groupBy(
        F.col("fetched_at").cast("date").alias("day")
    ).agg(
        F.count("*").alias("n_attempts"),
        F.count("size").alias("n_usable"),
        F.expr("sum(coalesce(size, 0)) AS total_bytes"),
        F.expr("count_if(content_id = known_id) AS n_redundant"),
        F.expr("sum(if(content_id = known_id, size, 0)) AS redundant_bytes"),
    )
