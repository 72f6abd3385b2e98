"""Intermediate results of the larger jobs, for tracing an unexpected value back to its input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.operators.changes import FILE_KEYS, classify_changes
from statmill.operators.cleaning import trim_strings
from statmill.operators.selection import (
    filter_equals,
    filter_fetched,
    filter_range,
    select_and_rename,
)
from statmill.plans.mirror.sync import read_source
from statmill.plans.reports.defaults import (
    END_YEAR,
    INDICATOR,
    PERIOD,
    SERIES_ID,
    START_YEAR,
)
from statmill.plans.reports.headline import filter_series_observations
from statmill.sources.downloads import deduplicate_downloads, with_latest_download
from statmill.sources.inputs import read_input
from statmill.sources.listings import MIRRORED_SUFFIXES, get_current_entries
from statmill.sources.observations import cast_observations
from statmill.sources.responses import check_responses, flatten_responses
from statmill.sources.snapshots import get_latest_snapshots, explode_snapshot_records


def trimmed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations trimmed but not yet cast, so malformed numbers remain visible."""
    return trim_strings(read_input(spark, data_dir, "observations"))


def typed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observation updates from later releases, trimmed and cast."""
    return cast_observations(read_input(spark, data_dir, "observation_updates"))


def series_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    series_id: str = SERIES_ID,
    period: str = PERIOD
) -> DataFrame:
    """Return the typed observations for one series and period."""
    return filter_series_observations(
        read_input(spark, data_dir, "observations"), series_id, period
    )


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid API response into its records, including retries."""
    validated = check_responses(read_input(spark, data_dir, "api_responses"))
    return flatten_responses(validated.dropDuplicates(["response_id"]))


def records_in_years(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR
) -> DataFrame:
    """Return the records of all stored snapshots within an inclusive range of years."""
    records = explode_snapshot_records(read_input(spark, data_dir, "snapshot_files"))
    return filter_range(records, "year", start_year, end_year)


def population_by_country(
    spark: SparkSession, data_dir: str, *, indicator: str = INDICATOR
) -> DataFrame:
    """Return the lookup table of population by country and year that observations are joined to."""
    snapshots = filter_equals(
        read_input(spark, data_dir, "snapshot_files"), indicator=indicator
    )
    records = explode_snapshot_records(get_latest_snapshots(snapshots))
    return select_and_rename(records, ["country_code", "year"], {"value": "population"})


def wanted_files(
    spark: SparkSession, data_dir: str, *, suffixes: Sequence[str] = MIRRORED_SUFFIXES
) -> DataFrame:
    """Return the files to mirror from each directory's latest listing page."""
    return get_current_entries(read_input(spark, data_dir, "listing_pages"), suffixes)


def usable_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful, non-empty downloads with their content size and MD5."""
    usable = filter_fetched(read_input(spark, data_dir, "downloads"))
    return deduplicate_downloads(usable, hash=F.md5("content"))


def listed_file_actions(
    spark: SparkSession, data_dir: str, *, suffixes: Sequence[str] = MIRRORED_SUFFIXES
) -> DataFrame:
    """Return the planned sync action for each file to mirror, and the download it is based on."""
    fetched = with_latest_download(*read_source(spark, data_dir, suffixes))
    classified = classify_changes(fetched, read_input(spark, data_dir, "store_objects"))
    return classified.select(*FILE_KEYS, "download_id", "hash", "action")
