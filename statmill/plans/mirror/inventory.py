"""Inventory and integrity checks for the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.objects import (
    content_hash,
    directory_of,
    file_key,
    name_of,
    unquote_etag,
)
from statmill.operators.aggregation import with_group_aggregate
from statmill.operators.graphs import connected_components
from statmill.operators.joins import enrich_by_key
from statmill.operators.selection import filter_fetched
from statmill.plans.mirror.sync import read_manifests, read_objects
from statmill.sources.inputs import read_input
from statmill.storage.scratch import materialize


def scan_inventory(objects: DataFrame) -> DataFrame:
    """Return each object's location, size and computed MD5, and whether its etag matches."""
    inventory = objects.select(
        "object_key",
        directory_of("object_key").alias("directory"),
        name_of("object_key").alias("name"),
        F.octet_length("content").cast("bigint").alias("size"),
        F.md5("content").alias("hash"),
        unquote_etag("etag").alias("etag"),
        "last_modified",
    )
    return inventory.selectExpr(
        "* EXCEPT (last_modified)", "etag = hash AS etag_matches", "last_modified"
    )


def scan_store_inventory(
    spark: SparkSession, data_dir: str, *, mirror: str | None = None
) -> DataFrame:
    """List every stored object with its size and computed content hash, and validate its etag."""
    return scan_inventory(read_objects(spark, data_dir, mirror))


def mirror_audit(
    spark: SparkSession, data_dir: str, *, mirror: str | None = None
) -> DataFrame:
    """Find objects that are ``missing``, ``altered`` or ``stray`` according to the manifests.

    Content hashes are recomputed because an etag can be stale after an edit.
    """
    expected = read_manifests(spark, data_dir, mirror).select(
        file_key(), "directory", F.col("hash").alias("manifest_hash")
    )
    actual = scan_inventory(read_objects(spark, data_dir, mirror)).selectExpr(
        "object_key", "hash AS content_hash"
    )
    comparison = expected.join(actual, "object_key", "full").selectExpr(
        "object_key",
        "directory",
        """CASE WHEN content_hash IS NULL THEN 'missing'
                WHEN directory IS NULL THEN 'stray'
                WHEN NOT manifest_hash <=> content_hash THEN 'altered' END AS problem""",
        "manifest_hash",
        "content_hash",
    )
    return comparison.filter("problem IS NOT NULL")


def duplicate_files(
    spark: SparkSession, data_dir: str, *, mirror: str | None = None
) -> DataFrame:
    """Find duplicate content and report the bytes used by the redundant copies."""
    objects = read_objects(spark, data_dir, mirror).select(
        "object_key",
        content_hash("content"),
        F.md5("content").alias("hash"),
        F.octet_length("content").cast("bigint").alias("size"),
    )
    return (
        objects.filter("size > 0")
        .groupBy("content_id", "hash", "size")
        .agg(F.count("*").alias("n_copies"), F.min("object_key").alias("first_key"))
        .filter("n_copies > 1")
        .selectExpr("* EXCEPT (content_id)", "size * (n_copies - 1) AS wasted_bytes")
    )


def file_lineage_groups(
    spark: SparkSession, data_dir: str, *, mirror: str | None = None
) -> DataFrame:
    """Group files into connected components, linking any that have ever had the same content.

    Each file is linked only to the smallest object key with the same content hash, so n files with
    the same content produce n edges rather than n squared.
    """
    stored = read_objects(spark, data_dir, mirror).filter("octet_length(content) > 0")
    fetched = filter_fetched(read_input(spark, data_dir, "downloads"))
    file_hashes = materialize(
        stored.select("object_key", content_hash("content"))
        .unionByName(fetched.select(file_key(), content_hash("content")))
        .distinct()
    )
    edges = with_group_aggregate(
        file_hashes, ["content_id"], "b", F.min, "object_key", "object_key"
    )
    components = connected_components(edges.selectExpr("object_key AS a", "b"))

    groups = components.selectExpr("node AS object_key", "component AS group_key")
    groups_with_size = with_group_aggregate(
        groups, ["group_key"], "group_size", F.sum, F.lit(1), "object_key"
    )
    files = file_hashes.select("object_key").distinct()
    return enrich_by_key(files, groups_with_size, ["object_key"]).selectExpr(
        "object_key",
        "coalesce(group_key, object_key) AS group_key",
        "coalesce(group_size, 1) AS group_size",
    )
