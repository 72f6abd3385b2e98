"""Parse and serialize sync manifests, which record the last known state of each file.

The JSON format of a manifest is ``{"files": {name: {"hash", "size", "last_modified"}}}``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.documents import parse_document
from statmill.functions.numerals import to_integer
from statmill.functions.times import format_listing_time, listing_time
from statmill.operators.changes import FILE_KEYS
from statmill.operators.ranking import latest_per_key

MANIFEST_NAME = "sync_state.json"
MANIFEST_SCHEMA = "directory string, name string, hash string, size bigint, last_modified timestamp_ntz"


def _parse_files_map() -> Column:
    return parse_document("body", "struct<files: map<string, string>>").files


def parse_manifests(states: DataFrame) -> DataFrame:
    """Return one typed row per directory and name. An unreadable document is treated as empty.

    For duplicate names, the last entry is kept. A missing or malformed field is null.
    """
    entries = states.select(
        "directory", F.posexplode(_parse_files_map()).alias("position", "name", "entry")
    )
    fields = F.from_json("entry", "hash string, size string, last_modified string")
    return (
        latest_per_key(entries, FILE_KEYS, ["position"])
        .withColumn("entry", fields)
        .select(
            *FILE_KEYS,
            "entry.hash",
            to_integer("entry.size", "bigint").alias("size"),
            listing_time("entry.last_modified").alias("last_modified"),
        )
    )


def get_unreadable_manifests(states: DataFrame) -> DataFrame:
    """Return the manifests that are not complete JSON documents with a ``files`` object."""
    return states.filter(_parse_files_map().isNull())


def file_count() -> Column:
    """Count the distinct file names in the manifest ``body``; null if it is unreadable."""
    return F.array_size(F.array_distinct(F.map_keys(_parse_files_map()))).cast("bigint")


def serialize_manifests(manifests: DataFrame, directories: DataFrame) -> DataFrame:
    """Build a JSON ``body`` for each ``directory`` in ``directories``, even if it has no entries."""
    entry = F.struct(
        "hash",
        F.col("size").cast("string").alias("size"),
        format_listing_time(F.col("last_modified")).alias("last_modified"),
    )
    entries = F.sort_array(
        F.collect_list(F.when(F.isnotnull("name"), F.struct("name", entry)))
    )
    body = F.to_json(F.struct(F.map_from_entries(entries).alias("files"))).alias("body")
    distinct_dirs = directories.select("directory").distinct()
    return (
        distinct_dirs.join(manifests, "directory", "left")
        .groupBy("directory")
        .agg(body)
    )
