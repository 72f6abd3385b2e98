"""Change detection between a source and its copy. Only names and hashes are shuffled.

A *change set* has one row per ``directory`` and ``name``, with an ``action``: ``added``,
``updated``, ``unchanged``, ``skipped`` or ``deleted``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.objects import file_key, unquote_etag
from statmill.operators.joins import filter_by_keys

FILE_KEYS = ["directory", "name"]
CHANGING_ACTIONS = ("added", "updated", "deleted")

# Derive a file's action by comparing its fetched content `hash` with the copy's `stored_hash`.
ACTION_SQL = """
    CASE WHEN hash IS NULL THEN 'skipped'
         WHEN stored_hash IS NULL THEN 'added'
         WHEN stored_hash <> hash THEN 'updated'
         ELSE 'unchanged' END
"""


def with_stored_hash(files_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Add ``stored_hash``, the unquoted ETag of each file's object, or null if none is stored."""
    inventory_df = objects_df.select(
        "object_key", unquote_etag("etag").alias("stored_hash")
    )
    return (
        files_df.select("*", file_key())
        .join(inventory_df, "object_key", "left")
        .drop("object_key")
    )


def classify_changes(files_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Add the ``action`` for each source file, based only on its content ``hash``.

    A file without a hash could not be fetched and is skipped, leaving its stored copy unchanged.
    """
    return (
        with_stored_hash(files_df, objects_df)
        .withColumn("action", F.expr(ACTION_SQL))
        .drop("stored_hash")
    )


def detect_deletions(manifest_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return the manifest entries whose files are missing from the source listing.

    A directory with no listed files is treated as unreachable, not empty, and yields no deletions.
    """
    return filter_by_keys(manifest_df, listing_df.select("directory")).join(
        listing_df, FILE_KEYS, "left_anti"
    )


def confirmed_entries(changes_df: DataFrame) -> DataFrame:
    """Return manifest entries for the successfully fetched files in a change set."""
    return changes_df.filter("hash IS NOT NULL").select(
        *FILE_KEYS, "hash", "size", "last_modified"
    )


def merge_manifest(
    manifest_df: DataFrame, confirmed_df: DataFrame, deleted_df: DataFrame
) -> DataFrame:
    """Upsert the confirmed entries, drop the deleted files and keep all other entries."""
    affected_keys_df = confirmed_df.select(*FILE_KEYS).unionByName(
        deleted_df.select(*FILE_KEYS)
    )
    return manifest_df.join(affected_keys_df, FILE_KEYS, "left_anti").unionByName(
        confirmed_df
    )


def summarize_changes(changes_df: DataFrame, *, with_names: bool = True) -> DataFrame:
    """Return each directory's sorted added, updated and deleted names, and counts of other files.

    A directory's lists are collected into one row. With ``with_names=False``, changed files are
    only counted, which keeps that row small regardless of the number of files.
    """
    listed_actions = CHANGING_ACTIONS if with_names else ()
    counted_actions = [
        name
        for name in (*CHANGING_ACTIONS, "unchanged", "skipped")
        if name not in listed_actions
    ]
    action = F.col("action")
    return changes_df.groupBy("directory").agg(
        F.max("page_id").alias("page_id"),
        *(
            F.sort_array(F.collect_list(F.when(action == name, F.col("name")))).alias(
                name
            )
            for name in listed_actions
        ),
        *(F.count_if(action == name).alias(f"n_{name}") for name in counted_actions),
    )


def select_rows_to_upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    looked_up: bool = False,
) -> DataFrame:
    """Return the top-ranked incoming row per key, if it is new or outranks the stored row.

    Rows are ranked by the ``order_by`` columns with nulls lowest, so the upsert is idempotent and
    independent of arrival order. Columns found only in ``stored_df`` keep their values and are null
    for new keys. Pass ``looked_up=True`` if ``stored_df`` is already filtered to the incoming keys;
    this saves two passes over ``incoming_df`` and gives the same result.
    """
    preserved_cols = [
        column for column in stored_df.columns if column not in (*keys, *order_by)
    ]
    matched_df = (
        stored_df if looked_up else filter_by_keys(stored_df, incoming_df.select(*keys))
    )
    candidates_df = matched_df.withColumn("_stored", F.lit(True)).unionByName(
        incoming_df.select(*keys, *order_by, F.lit(False).alias("_stored")),
        allowMissingColumns=True,
    )
    top_ranked_df = candidates_df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, "_stored")).alias("_winner"),
        *(F.max(column).alias(column) for column in preserved_cols),
    )
    return (
        top_ranked_df.select(*keys, "_winner.*", *preserved_cols)
        .filter("NOT _stored")
        .drop("_stored")
    )
