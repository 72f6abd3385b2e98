"""Load observations from the mirrored data files and compare file versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.functions.objects import content_hash, directory_of, file_key
from statmill.operators.aggregation import sum_by_period
from statmill.operators.joins import enrich_by_key, filter_by_keys
from statmill.operators.ranking import latest_per_key
from statmill.operators.selection import filter_fetched
from statmill.plans.mirror.sync import read_objects
from statmill.sources.data_files import (
    HISTORY_SUFFIX,
    KNOWN_COLUMNS,
    validate_headers,
    filter_data_files,
    parse_data_files,
    header_fields,
    get_rejected_files,
)
from statmill.sources.downloads import DOWNLOAD_ORDER, get_downloaded_objects
from statmill.sources.inputs import read_input
from statmill.sources.observations import (
    OBSERVATION_KEY,
    parse_observations,
    cast_observations,
)
from statmill.storage.scratch import materialize, new_scratch_path
from statmill.storage.tables import KeyedTable, Table

OBJECT_KEYS = ["object_key"]


def load_files(files: DataFrame, target: str) -> Table:
    """Load data files into a typed table, and record rejected files with their rejection reason."""
    spark = files.sparkSession
    observations = Table(spark, f"{target}/file_observations")
    run_concurrently(
        spark,
        lambda: observations.replace(_parse_typed_rows(files)),
        lambda: Table(spark, f"{target}/rejected_files").replace(
            get_rejected_files(files)
        ),
    )
    return observations


def refresh_files(files: DataFrame, target: str) -> DataFrame:
    """Like ``load_files``, but parse only the files added or rewritten since the last call."""
    spark = files.sparkSession
    observations, rejected_files, loaded_versions = (
        KeyedTable(spark, f"{target}/{name}", OBJECT_KEYS)
        for name in ("file_observations", "rejected_files", "file_versions")
    )
    versions = files.select(*OBJECT_KEYS, "etag", "last_modified")
    if not loaded_versions.exists():
        initial_rows = load_files(files, target).read()
        loaded_versions.replace(versions)
        return initial_rows

    new_versions = materialize(versions.subtract(loaded_versions.read()))
    stale_versions = materialize(loaded_versions.read().subtract(versions))
    if not (new_versions.isEmpty() and stale_versions.isEmpty()):
        changed_files = filter_by_keys(files, new_versions.select(*OBJECT_KEYS))
        run_concurrently(
            spark,
            lambda: observations.upsert(
                _parse_typed_rows(changed_files), remove=stale_versions
            ),
            lambda: rejected_files.upsert(
                get_rejected_files(changed_files), remove=stale_versions
            ),
        )
        loaded_versions.upsert(new_versions, remove=stale_versions)
    return observations.read()


def load_data_files(
    spark: SparkSession,
    data_dir: str,
    *,
    mirror: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load all mirrored tab-separated data files into one typed table."""
    files = filter_data_files(read_objects(spark, data_dir, mirror))
    return load_files(files, target or new_scratch_path(spark, "data-files")).read()


def normalize_headers(
    spark: SparkSession, data_dir: str, *, mirror: str | None = None
) -> DataFrame:
    """Return each file's raw and normalized column names, flagging collisions and unknown names."""
    files = validate_headers(filter_data_files(read_objects(spark, data_dir, mirror)))
    fields = files.select(
        *OBJECT_KEYS, "header", F.posexplode(header_fields()).alias("i", "raw_name")
    )
    return fields.selectExpr(
        *OBJECT_KEYS,
        "i + 1 AS position",
        "raw_name",
        "header[i] AS clean_name",
        "size(header) - size(array_remove(header, header[i])) > 1 AS collides",
    ).withColumn("expected", F.col("clean_name").isin(*KNOWN_COLUMNS))


def reload_changed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    mirror: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update the typed table by parsing only the files that changed at the source.

    Returns each file's row count and sum of values after the update. Files are marked as loaded
    only after their rows are written, so a run interrupted between the two steps is safe to retry.
    """
    target = target or new_scratch_path(spark, "data-files")
    stored_files = filter_data_files(read_objects(spark, data_dir, mirror))
    downloads = read_input(spark, data_dir, "downloads")
    observations = KeyedTable(spark, f"{target}/current_observations", OBJECT_KEYS)
    loaded_files = KeyedTable(spark, f"{target}/loaded_files", OBJECT_KEYS)
    stored_hash = content_hash("content")
    stored_hashes = stored_files.select(
        *OBJECT_KEYS, stored_hash, stored_hash.alias("stored_id")
    )

    def find_changed_files() -> DataFrame:
        loaded_hashes = (
            loaded_files.initialize(stored_hashes)
            .read()
            .withColumnRenamed("content_id", "loaded_id")
        )
        latest = enrich_by_key(_latest_versions(downloads), loaded_hashes, OBJECT_KEYS)
        return materialize(latest.filter("NOT content_id <=> loaded_id"))

    changed_files, _ = run_concurrently(
        spark,
        find_changed_files,
        lambda: observations.initialize(_parse_typed_rows(stored_files)),
    )
    if not changed_files.isEmpty():
        observations.upsert(
            _parse_typed_rows(get_downloaded_objects(downloads, changed_files)),
            remove=changed_files,
        )
        loaded_files.upsert(changed_files)

    cleaned_rows = observations.read().withColumn(
        "value", F.nanvl("value", F.lit(None))
    )
    totals = sum_by_period(cleaned_rows, OBJECT_KEYS, "value", "value_sum")
    return totals.join(loaded_files.read(), OBJECT_KEYS).selectExpr(
        *OBJECT_KEYS, "n_rows", "value_sum", "NOT content_id <=> stored_id AS reloaded"
    )


def data_file_row_changes(
    spark: SparkSession, data_dir: str, *, mirror: str | None = None
) -> DataFrame:
    """Return the observations that were inserted, removed or revised since a file was mirrored.

    Only files whose bytes differ from their latest download are parsed. A file is skipped if
    either version is rejected, since all of its rows would appear to have changed.
    """
    stored_files = filter_data_files(read_objects(spark, data_dir, mirror))
    downloads = read_input(spark, data_dir, "downloads")
    valid_files = validate_headers(stored_files).filter("rejection IS NULL")
    changed_files = materialize(
        _latest_versions(downloads)
        .join(
            valid_files.select(
                *OBJECT_KEYS, content_hash("content").alias("stored_id")
            ),
            OBJECT_KEYS,
        )
        .filter("rejection IS NULL AND content_id <> stored_id")
        .select(*OBJECT_KEYS, "download_id")
    )
    old_rows = parse_data_files(
        filter_by_keys(stored_files, changed_files.select(*OBJECT_KEYS))
    )
    new_rows = parse_data_files(get_downloaded_objects(downloads, changed_files))
    combined = old_rows.withColumn("is_old", F.lit(True)).unionByName(
        new_rows.withColumn("is_old", F.lit(False))
    )
    return _diff_versions(combined, "object_key", F.col("is_old")).filter(
        "change IS NOT NULL"
    )


def current_vs_history(
    spark: SparkSession, data_dir: str, *, mirror: str | None = None
) -> DataFrame:
    """Count matches and mismatches between each directory's current-data and full-history files."""
    rows = parse_data_files(filter_data_files(read_objects(spark, data_dir, mirror)))
    rows_with_directory = rows.withColumn("directory", directory_of("object_key"))
    diff = _diff_versions(
        rows_with_directory, "directory", F.col("object_key").endswith(HISTORY_SUFFIX)
    )
    counts = diff.groupBy("directory").agg(
        F.expr("count_if(change IS NULL) AS n_equal"),
        F.expr("count_if(change = 'revised') AS n_different"),
        F.expr("count_if(change = 'inserted') AS n_only_current"),
        F.expr("count_if(change = 'removed') AS n_only_history"),
    )
    return counts.filter(
        "n_equal + n_different + least(n_only_current, n_only_history) > 0"
    )


def _parse_typed_rows(files: DataFrame) -> DataFrame:
    return cast_observations(parse_data_files(files), verbatim=OBJECT_KEYS)


def _latest_versions(downloads: DataFrame) -> DataFrame:
    """Return the ID, ``content_id`` and ``rejection`` of each data file's latest usable download."""
    files = validate_headers(
        filter_data_files(filter_fetched(downloads).select("*", file_key()))
    )
    versions = files.select(
        *OBJECT_KEYS, *DOWNLOAD_ORDER, content_hash("content"), "rejection"
    )
    return latest_per_key(versions, OBJECT_KEYS, DOWNLOAD_ORDER)


def _diff_versions(raw_rows: DataFrame, group_column: str, is_old: Column) -> DataFrame:
    """Compare the old and new maximum values per ``group_column`` and observation key.

    Returns both values and the ``change`` type, which is null for unchanged observations.
    """
    aggregated = (
        parse_observations(raw_rows.withColumn("is_old", is_old))
        .groupBy(group_column, *OBSERVATION_KEY)
        .agg(
            F.expr("bool_or(is_old) AS in_old"),
            F.expr("bool_or(NOT is_old) AS in_new"),
            F.expr("max(if(is_old, value, NULL)) AS old_value"),
            F.expr("max(if(is_old, NULL, value)) AS new_value"),
        )
    )
    return aggregated.selectExpr(
        group_column,
        *OBSERVATION_KEY,
        """CASE WHEN NOT in_old THEN 'inserted'
                WHEN NOT in_new THEN 'removed'
                WHEN NOT old_value <=> new_value THEN 'revised' END AS change""",
        "old_value",
        "new_value",
    )
