"""Read-only dry runs that preview the next sync."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statmill.operators.changes import FILE_KEYS, detect_deletions, summarize_changes
from statmill.operators.joins import enrich_by_key
from statmill.operators.selection import select_and_rename
from statmill.plans.mirror.sync import (
    plan_changes,
    read_source,
    read_manifests,
    read_objects,
)
from statmill.sources.downloads import with_latest_download
from statmill.sources.inputs import read_input
from statmill.sources.listings import MIRRORED_SUFFIXES, get_current_entries


def change_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    mirror: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
    with_names: bool = True,
) -> DataFrame:
    """Report per directory which files a sync would add, update and delete."""
    entries, downloads = read_source(spark, data_dir, suffixes)
    manifests = read_manifests(spark, data_dir, mirror)
    objects = read_objects(spark, data_dir, mirror)
    changes = plan_changes(entries, downloads, objects, manifests)
    return summarize_changes(changes, with_names=with_names)


def plan_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    mirror: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
) -> DataFrame:
    """Identify new or changed files to download, based on listed size and modification time.

    A file is marked ``same`` only if both values are non-null and match its manifest entry.
    """
    entries = get_current_entries(
        read_input(spark, data_dir, "listing_pages"), suffixes
    )
    manifests = read_manifests(spark, data_dir, mirror)
    manifest_metadata = manifests.selectExpr(
        *FILE_KEYS, "struct(size, last_modified) AS recorded"
    )
    return enrich_by_key(entries, manifest_metadata, FILE_KEYS).selectExpr(
        *FILE_KEYS,
        "size",
        """CASE WHEN recorded IS NULL THEN 'new'
                WHEN size = recorded.size AND last_modified = recorded.last_modified THEN 'same'
                ELSE 'changed' END AS reason""",
    )


def renamed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    mirror: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
) -> DataFrame:
    """Detect renames by joining removed files to added files on directory and content hash."""
    entries, downloads = read_source(spark, data_dir, suffixes)
    manifests = read_manifests(spark, data_dir, mirror)
    removed = manifests.join(entries, FILE_KEYS, "left_anti")
    added = with_latest_download(
        entries.join(manifests, FILE_KEYS, "left_anti"), downloads
    )

    join_keys = ["directory", "hash"]
    old_names = select_and_rename(removed, join_keys, {"name": "old_name"})
    new_names = select_and_rename(added, join_keys, {"name": "new_name"})
    return old_names.join(new_names, join_keys).select(
        "directory", "old_name", "new_name", "hash"
    )


def pending_deletions(
    spark: SparkSession,
    data_dir: str,
    *,
    mirror: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
) -> DataFrame:
    """List the manifest entries of the files that a sync would delete, for review beforehand."""
    entries = get_current_entries(
        read_input(spark, data_dir, "listing_pages"), suffixes
    )
    manifests = read_manifests(spark, data_dir, mirror)
    return detect_deletions(manifests, entries)
