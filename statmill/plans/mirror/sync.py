"""Sync the mirror with the source, detecting changed files by content hash.

Four rules prevent data loss. A failed or empty page leaves its directory unchanged. A failed
download keeps the existing copy. Only files tracked in a manifest are ever deleted. The manifest
is saved last, so it never records a change that was not applied.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.functions.objects import compute_etag, file_key
from statmill.functions.times import time_literal
from statmill.operators.changes import (
    CHANGING_ACTIONS,
    FILE_KEYS,
    classify_changes,
    confirmed_entries,
    detect_deletions,
    merge_manifest,
)
from statmill.sources.downloads import (
    get_downloaded_objects,
    filter_downloads_by_pages,
    with_latest_download,
)
from statmill.sources.inputs import SCHEMAS, read_input
from statmill.sources.listings import MIRRORED_SUFFIXES, get_current_entries
from statmill.sources.manifests import MANIFEST_SCHEMA, parse_manifests
from statmill.storage.scratch import materialize, new_scratch_path
from statmill.storage.tables import KeyedTable, Table


class Mirror:
    """Mirrored files and their manifests, stored as two tables under ``target``.

    Each file is a row keyed by ``object_key``. Listed names are never used as paths, which prevents
    path traversal, and all files in a sync are committed atomically. Each sync writes only its own
    changes; ``compact_mirror`` compacts them.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.objects = KeyedTable(
            spark,
            f"{target}/objects",
            ["object_key"],
            SCHEMAS["store_objects"],
            max_changes=None,
        )
        self.manifests = Table(spark, f"{target}/manifests", MANIFEST_SCHEMA)

    def adopt(self, data_dir: str) -> Self:
        """On first use, initialize the objects and manifests from an existing store, if any."""
        objects = read_input(self.spark, data_dir, "store_objects", optional=True)
        sync_states = read_input(self.spark, data_dir, "sync_states", optional=True)
        run_concurrently(
            self.spark,
            lambda: self.objects.initialize(objects),
            lambda: self.manifests.initialize(parse_manifests(sync_states)),
        )
        return self

    def plan(self, entries: DataFrame, downloads: DataFrame) -> DataFrame:
        """Compute the change set needed to sync the mirror with the listed ``entries``."""
        changes = plan_changes(
            entries, downloads, self.objects.read(), self.manifests.read()
        )
        return materialize(changes)

    def sync(self, entries: DataFrame, downloads: DataFrame) -> DataFrame:
        """Plan and apply the changes, update the manifests and return the change set."""
        changes = self.plan(entries, downloads)
        self.apply_changes(changes, downloads)
        self.save_manifests(changes)
        return changes

    def sync_from(self, data_dir: str, suffixes: Sequence[str]) -> DataFrame:
        """Initialize from the store in ``data_dir`` if needed, then sync from the latest pages."""
        source, _ = run_concurrently(
            self.spark,
            lambda: read_source(self.spark, data_dir, suffixes),
            lambda: self.adopt(data_dir),
        )
        return self.sync(*source)

    def apply_changes(
        self, changes: DataFrame, downloads: DataFrame, label: str = ""
    ) -> None:
        """Upsert the added and updated files with their MD5, and remove the deleted ones."""
        if changes.filter(F.col("action").isin(*CHANGING_ACTIONS)).isEmpty():
            return
        upserts = changes.filter("action IN ('added', 'updated')").select(
            "*", file_key()
        )
        uploads = get_downloaded_objects(downloads, upserts).withColumns(
            {"etag": compute_etag("content"), "last_modified": F.col("fetched_at")}
        )
        deleted_keys = changes.filter("action = 'deleted'").select(file_key())
        self.objects.upsert(uploads, remove=deleted_keys, label=label)

    def save_manifests(self, changes: DataFrame, label: str = "") -> None:
        """Merge applied changes into the manifests, skipping the write if already up to date."""
        manifests = self.manifests.read()
        confirmed = confirmed_entries(changes)
        deleted = changes.filter("action = 'deleted'")
        if not (deleted.isEmpty() and confirmed.subtract(manifests).isEmpty()):
            self.manifests.replace(merge_manifest(manifests, confirmed, deleted), label)


def read_source(
    spark: SparkSession,
    data_dir: str,
    suffixes: Sequence[str],
    before: str | datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the matching entries of each directory's latest page, and their downloads.

    Entries are materialized so that pages are parsed only once. If ``before`` is set, pages fetched
    at or after that time are left for a later sync.
    """
    pages, downloads = (
        read_input(spark, data_dir, name) for name in ("listing_pages", "downloads")
    )
    if before:
        pages = pages.filter(F.col("fetched_at") < time_literal(before))
    entries = materialize(get_current_entries(pages, suffixes))
    return entries, filter_downloads_by_pages(downloads, entries)


def read_objects(spark: SparkSession, data_dir: str, mirror: str | None) -> DataFrame:
    """Read the objects from ``mirror``, or from the input tables if it is None."""
    if mirror is None:
        return read_input(spark, data_dir, "store_objects")
    return Mirror(spark, mirror).objects.read_existing()


def read_manifests(spark: SparkSession, data_dir: str, mirror: str | None) -> DataFrame:
    """Read the manifests from ``mirror``, or from the input tables if it is None."""
    if mirror is None:
        return parse_manifests(read_input(spark, data_dir, "sync_states"))
    return Mirror(spark, mirror).manifests.read_existing()


def plan_changes(
    entries: DataFrame, downloads: DataFrame, objects: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Compute the change set for the ``entries`` to mirror, taken from one page per directory."""
    classified = classify_changes(
        with_latest_download(entries.drop("uri"), downloads), objects
    )
    deleted = detect_deletions(manifests, entries).select(
        *FILE_KEYS, F.lit("deleted").alias("action")
    )
    return classified.unionByName(deleted, allowMissingColumns=True)


def sync_mirror(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
) -> DataFrame:
    """Sync every directory from its latest index page and return the action taken on each file.

    Idempotent: a second run on the same target writes nothing to it.
    """
    mirror = Mirror(spark, target or new_scratch_path(spark, "mirror"))
    return mirror.sync_from(data_dir, suffixes).select(*FILE_KEYS, "action", "hash")


def compact_mirror(
    spark: SparkSession, data_dir: str, *, mirror: str, buckets: int = 8
) -> DataFrame:
    """Compact the accumulated sync changes bucket by bucket and return the obsolete paths."""
    objects = Mirror(spark, mirror).adopt(data_dir).objects.compact_by_bucket(buckets)
    return spark.createDataFrame(
        [(path,) for path in objects.obsolete_paths()], "obsolete string"
    )


def sync_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
) -> DataFrame:
    """Simulate recovery from an interrupted sync and list the mirror's final contents.

    The first attempt stores only the added files and saves no manifest. The second starts from
    scratch, detects the already stored files by hash, and applies the remaining changes.
    """
    target = target or new_scratch_path(spark, "mirror")
    entries, downloads = read_source(spark, data_dir, suffixes)

    interrupted_mirror = Mirror(spark, target).adopt(data_dir)
    additions = interrupted_mirror.plan(entries, downloads).filter("action = 'added'")
    interrupted_mirror.apply_changes(additions, downloads)

    restarted_mirror = Mirror(spark, target)
    restarted_mirror.sync(entries, downloads)
    return restarted_mirror.objects.read().selectExpr(
        "object_key", "bigint(octet_length(content)) AS size", "md5(content) AS hash"
    )
