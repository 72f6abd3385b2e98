"""Import existing files into the input tables. Repeated imports append only new data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.objects import directory_of, name_of
from statmill.functions.text import utf8_text
from statmill.functions.times import as_utc
from statmill.sources.files import read_delimited, read_objects
from statmill.sources.inputs import append_input, read_input
from statmill.sources.manifests import MANIFEST_NAME
from statmill.sources.snapshots import KEY_PATTERN
from statmill.storage.scratch import broadcast_if_small, materialize


def import_store(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str,
    manifest_name: str = MANIFEST_NAME,
) -> DataFrame:
    """Import the files in a folder or bucket as mirrored objects, manifests or snapshots.

    Returns each file's input table and ``status``: ``imported``, ``known``, or ``changed`` since it
    was imported. These tables hold the state before the first sync, with one row per key, so a
    changed file is reported but not reimported.
    """
    target_table = (
        F.when(name_of("object_key") == manifest_name, "sync_states")
        .when(F.col("object_key").rlike(KEY_PATTERN), "snapshot_files")
        .otherwise("store_objects")
    )
    files = materialize(read_objects(spark, folder)).withColumns(
        {
            "table": target_table,
            "body": utf8_text(F.col("content")),
            "directory": directory_of("object_key"),
            "saved_at": F.col("last_modified"),
            "indicator": F.regexp_extract("object_key", KEY_PATTERN, 1),
            "country_code": F.regexp_extract("object_key", KEY_PATTERN, 2),
        }
    )
    columns_by_table = {
        "store_objects": ("object_key", "content"),
        "sync_states": ("directory", "body"),
        "snapshot_files": ("object_key", "body"),
    }
    reports = []
    for table_name, (key_column, content_column) in columns_by_table.items():
        existing = read_input(spark, data_dir, table_name, optional=True)
        hashes = materialize(
            existing.select(key_column, F.md5(content_column).alias("known_hash"))
        )
        status = f"""CASE WHEN known_hash IS NULL THEN 'imported'
                          WHEN known_hash = md5({content_column}) THEN 'known' ELSE 'changed' END"""
        table_files = files.filter(F.col("table") == table_name).join(
            broadcast_if_small(hashes), key_column, "left"
        )
        append_input(table_files.filter("known_hash IS NULL"), data_dir, table_name)
        reports.append(
            table_files.selectExpr("object_key", "`table`", f"{status} AS status")
        )
    return reduce(DataFrame.union, reports)


def import_observations(spark: SparkSession, data_dir: str, *, files: str) -> DataFrame:
    """Append rows from tab-separated data files of any size to the ``observations`` table.

    ``files`` is a file, folder or glob pattern. A file's modification time is used as its release
    time, so a file republished under the same name counts as a new release. Returns the row count
    of each imported release.
    """
    incoming = read_delimited(spark, files).withColumns(
        {
            "file_name": F.col("_metadata.file_path"),
            "released_at": as_utc(F.col("_metadata.file_modification_time")),
        }
    )
    existing = read_input(spark, data_dir, "observations", optional=True)
    release_keys = ["file_name", "released_at"]
    existing_releases = materialize(existing.select(*release_keys).distinct())
    new_rows = incoming.join(
        broadcast_if_small(existing_releases), release_keys, "left_anti"
    )
    append_input(new_rows.to(existing.schema), data_dir, "observations")

    by_release = read_input(spark, data_dir, "observations").groupBy(*release_keys)
    return by_release.agg(F.count("*").alias("n_rows")).join(
        existing_releases, release_keys, "left_anti"
    )
