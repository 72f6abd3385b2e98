"""Jobs that maintain the manifest table without modifying any mirrored files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statmill.actions import run_concurrently
from statmill.operators.changes import (
    confirmed_entries,
    detect_deletions,
    merge_manifest,
)
from statmill.plans.mirror.sync import read_source
from statmill.sources.downloads import with_latest_download
from statmill.sources.inputs import read_input
from statmill.sources.listings import MIRRORED_SUFFIXES
from statmill.sources.manifests import (
    MANIFEST_SCHEMA,
    parse_manifests,
    get_unreadable_manifests,
)
from statmill.storage.scratch import materialize, new_scratch_path
from statmill.storage.tables import Table


def load_manifests(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Parse the JSON manifests into one typed table and quarantine the unreadable ones."""
    target = target or new_scratch_path(spark, "manifests")
    sync_states = read_input(spark, data_dir, "sync_states")
    manifest_table = Table(spark, f"{target}/manifests", MANIFEST_SCHEMA)
    run_concurrently(
        spark,
        lambda: manifest_table.replace(parse_manifests(sync_states)),
        lambda: Table(spark, f"{target}/unreadable_manifests").replace(
            get_unreadable_manifests(sync_states)
        ),
    )
    return manifest_table.read()


def merge_manifests(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
) -> DataFrame:
    """Commit the manifests that result from syncing each directory's latest page.

    Entries are upserted for fetched files, kept for skipped files and deleted for unlisted files.
    """
    target = target or new_scratch_path(spark, "manifests")
    sync_states = read_input(spark, data_dir, "sync_states")
    entries, downloads = read_source(spark, data_dir, suffixes)
    manifest_table = Table(spark, f"{target}/manifests", MANIFEST_SCHEMA)
    existing, listed_files = run_concurrently(
        spark,
        lambda: manifest_table.initialize(parse_manifests(sync_states)).read(),
        lambda: materialize(with_latest_download(entries.drop("uri"), downloads)),
    )
    merged = merge_manifest(
        existing,
        confirmed_entries(listed_files),
        detect_deletions(existing, listed_files),
    )
    return manifest_table.replace(merged).read()
