"""Backfill all pending scheduled syncs and record each run's changes in the change log.

Runs are not executed sequentially. A run's action on a file depends only on that file's previous
event, so any number of runs can be computed in a single pass over the file events.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.operators.changes import (
    ACTION_SQL,
    CHANGING_ACTIONS,
    FILE_KEYS,
    with_stored_hash,
)
from statmill.operators.joins import enrich_by_key, filter_by_keys
from statmill.operators.ranking import latest_per_key
from statmill.operators.sequences import with_previous
from statmill.plans.mirror.sync import Mirror
from statmill.sources.downloads import (
    LISTED_FILE_KEY,
    filter_downloads_by_pages,
    with_latest_download,
)
from statmill.sources.inputs import read_input
from statmill.sources.listings import (
    PAGE_ORDER,
    MIRRORED_SUFFIXES,
    get_entries_to_mirror,
)
from statmill.storage.scratch import (
    materialize,
    materialize_with_metric,
    new_scratch_path,
)
from statmill.storage.tables import LogTable

logger = logging.getLogger(__name__)

# Rows with a name record a run's action on that file. Rows with a null name record a page outcome.
LOG_SCHEMA = """
    page_id bigint, directory string, fetched_at timestamp_ntz, name string, action string,
    hash string, download_id bigint, size bigint, last_modified timestamp_ntz, outcome string
"""


def sync_daily_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
) -> DataFrame:
    """Sync once per index page, in order, and return every addition, update and deletion.

    The change log acts as a write-ahead log. A restart first applies the logged runs and then
    processes only unlogged pages, so no run is logged twice. A page must therefore be recorded
    only after its downloads, as ``collect_files`` does.

    Every page is logged with an ``outcome``: ``run``, ``idle`` if it failed or lists no matching
    files, or ``late``. A late page arrived after a newer page of its directory was processed. It is
    skipped with a warning, since processing it would revert newer changes.
    """
    target = target or new_scratch_path(spark, "mirror")
    downloads = read_input(spark, data_dir, "downloads")
    change_log = LogTable(spark, f"{target}/change_log", LOG_SCHEMA)
    pages = read_input(spark, data_dir, "listing_pages")
    new_pages, n_late = materialize_with_metric(
        _find_unprocessed_pages(change_log.read(), pages), F.count_if("late")
    )
    if n_late:
        logger.warning(
            "%d pages came after newer ones had been run, and are set aside.", n_late
        )
    if change_log.exists():
        pages = filter_by_keys(pages, new_pages.filter("NOT late").select("page_id"))
    mirror, entries = run_concurrently(
        spark,
        lambda: Mirror(spark, target).adopt(data_dir),
        lambda: materialize(get_entries_to_mirror(pages, suffixes).drop("uri")),
    )
    if change_log.exists():
        _apply_last_entry(change_log, mirror, downloads)

    if not new_pages.isEmpty():
        actions = replay_runs(
            entries, downloads, mirror.objects.read(), mirror.manifests.read()
        )
        pages_with_entries = entries.select(
            "page_id", F.lit(True).alias("lists")
        ).distinct()
        outcomes = enrich_by_key(new_pages, pages_with_entries, ["page_id"]).withColumn(
            "outcome",
            F.expr("CASE WHEN late THEN 'late' WHEN lists THEN 'run' ELSE 'idle' END"),
        )
        change_log.append(actions.unionByName(outcomes, allowMissingColumns=True))
        _apply_last_entry(change_log, mirror, downloads)
    changes = change_log.read().filter(F.col("action").isin(*CHANGING_ACTIONS))
    return changes.select(
        "page_id", "directory", "fetched_at", "name", "action", "hash"
    )


def replay_runs(
    entries: DataFrame, downloads: DataFrame, objects: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Compute each run's action on each file, starting from the given objects and manifests.

    There are two event types: a file is fetched, or it is removed from the listing. A removal
    deletes the file only if it is in the manifest at that point. Skipped files produce no row.
    """
    fetched = with_latest_download(
        entries, filter_downloads_by_pages(downloads, entries)
    ).filter("hash IS NOT NULL")
    events = fetched.unionByName(
        _find_removed_names(entries, manifests), allowMissingColumns=True
    )
    events = materialize(events.withColumn("fetched", F.isnotnull("hash")))

    history = with_previous(
        events, FILE_KEYS, PAGE_ORDER, {"just_fetched": "fetched", "last_hash": "hash"}
    )
    initial_files = manifests.select(*FILE_KEYS, F.lit(True).alias("adopted"))
    history = with_stored_hash(
        enrich_by_key(history, initial_files, FILE_KEYS), objects
    )

    # Derive the state before each event. After a fetch the file is stored and in the manifest.
    # After a removal it is neither, except that an untracked file (never in a manifest) stays
    # stored. Before its first event the file is in its initial state.
    in_manifest = F.expr("coalesce(just_fetched, adopted, false)")
    stored_hash = F.expr("""CASE WHEN just_fetched THEN last_hash
                WHEN NOT just_fetched AND (adopted OR last_hash IS NOT NULL) THEN NULL
                ELSE stored_hash END""")
    return (
        history.filter(F.col("fetched") | in_manifest)
        .withColumn("stored_hash", stored_hash)
        .withColumn(
            "action", F.when(F.col("fetched"), F.expr(ACTION_SQL)).otherwise("deleted")
        )
    )


def _find_removed_names(entries: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the names removed since the previous run, comparing the first run to the manifest."""
    runs = entries.select(
        "directory", *PAGE_ORDER, F.col("page_id").alias("run")
    ).distinct()
    runs = with_previous(runs, ["directory"], PAGE_ORDER, {"previous_run": "run"})
    previous_files = runs.join(
        entries.selectExpr("page_id AS previous_run", "name"), "previous_run"
    )
    initial_files = runs.filter("previous_run IS NULL").join(
        manifests.select(*FILE_KEYS), "directory"
    )
    expected_files = previous_files.unionByName(initial_files).select(
        *FILE_KEYS, *PAGE_ORDER
    )
    return expected_files.join(entries, LISTED_FILE_KEY, "left_anti")


def _find_unprocessed_pages(change_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the pages not yet in the change log, with a ``late`` flag."""
    sort_key = F.struct(*PAGE_ORDER)
    last_runs = (
        change_log.filter("outcome = 'run'")
        .groupBy("directory")
        .agg(F.max(sort_key).alias("last"))
    )
    new_pages = pages.join(
        change_log.dropna(subset="outcome").select("page_id"), "page_id", "left_anti"
    )
    is_late = (sort_key < F.col("last")).eqNullSafe(True).alias("late")
    return enrich_by_key(new_pages, last_runs, ["directory"]).select(
        "directory", *PAGE_ORDER, is_late
    )


def _apply_last_entry(
    change_log: LogTable, mirror: Mirror, downloads: DataFrame
) -> None:
    """Apply the latest log commit's net changes to the mirror, writing each file at most once."""
    commit = change_log.commits()[-1]
    actions = change_log.read_commit(commit).dropna(subset="name")
    label = f"runs-{commit.number}"
    latest_changes = latest_per_key(
        actions.filter("action <> 'unchanged'"), FILE_KEYS, PAGE_ORDER
    )
    mirror.apply_changes(
        materialize(latest_changes),
        filter_downloads_by_pages(downloads, actions),
        label,
    )
    mirror.save_manifests(latest_per_key(actions, FILE_KEYS, PAGE_ORDER), label)
