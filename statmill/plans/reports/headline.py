"""The three headline reports: population statistics, best years, and one series by year.

Observations are used as published, including duplicates and annual means. If ``cleaned`` is set
to the target of ``clean_observations``, the reports read that table and skip parsing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.errors import MissingInputError
from statmill.operators.aggregation import argmax_by_group, mean_stddev, sum_by_period
from statmill.operators.joins import enrich_by_key
from statmill.operators.selection import filter_equals, filter_range, select_and_rename
from statmill.plans.indicators.ingest import read_snapshot_parts
from statmill.plans.observations.quality import read_observations
from statmill.plans.reports.defaults import (
    COUNTRY_CODE,
    END_YEAR,
    INDICATOR,
    PERIOD,
    SERIES_ID,
    START_YEAR,
)
from statmill.sources.files import (
    newest_file,
    read_delimited,
    read_json_records,
    unreadable_json_files,
)
from statmill.sources.observations import (
    OBSERVATION_KEY,
    SERIES_YEAR,
    cast_observations,
)
from statmill.sources.snapshots import (
    RAW_RECORD_SCHEMA,
    get_latest_feed_snapshot,
    explode_snapshot_records,
    cast_record_fields,
)
from statmill.storage import filesystem
from statmill.storage.scratch import new_scratch_path
from statmill.storage.tables import Table

STATISTIC_NAMES = {"mean_value": "mean_population", "stddev_value": "stddev_population"}


def compute_range_stats(
    records: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Return one row with the mean and sample standard deviation of values in a year range."""
    statistics = mean_stddev(
        filter_range(records, "year", start_year, end_year), "value"
    )
    return select_and_rename(statistics, [], STATISTIC_NAMES)


def sum_by_year(observations: DataFrame) -> DataFrame:
    """Compute ``yearly_sum`` for each series and year from raw or typed observations."""
    return sum_by_period(
        cast_observations(observations), SERIES_YEAR, "value", "yearly_sum"
    )


def best_year(sums: DataFrame) -> DataFrame:
    """Return each series' highest ``yearly_sum`` as ``max_value`` and its year (latest on ties)."""
    best = argmax_by_group(sums, ["series_id"], "yearly_sum", "year")
    return select_and_rename(
        best, ["series_id"], {"year": "best_year", "yearly_sum": "max_value"}
    )


def filter_series_observations(
    observations: DataFrame, series_id: str, period: str
) -> DataFrame:
    """Filter raw or typed observations to one series and period, and return typed rows."""
    # Unlike equality on the trimmed ID, this predicate is pushed down to the Parquet reader.
    candidates = observations.filter(F.col("series_id").contains(series_id))
    series_rows = filter_equals(
        cast_observations(candidates), series_id=series_id, period=period
    )
    return series_rows.select(*OBSERVATION_KEY, "value")


def build_series_report(series_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Left join ``population`` onto the series rows by year, leaving unmatched years null."""
    population = select_and_rename(records, ["year"], {"value": "population"})
    return enrich_by_key(series_rows, population, ["year"])


class Reports:
    """The three report tables stored under the ``target`` directory."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.stats = Table(spark, f"{target}/population_stats")
        self.best_years = Table(spark, f"{target}/best_years")
        self.series = Table(spark, f"{target}/series_report")

    def publish(
        self,
        observations: DataFrame,
        records: DataFrame,
        *,
        series_id: str = SERIES_ID,
        period: str = PERIOD,
        start_year: int = START_YEAR,
        end_year: int = END_YEAR,
    ) -> None:
        """Rebuild and overwrite all three reports from the observations and population records."""
        series_rows = filter_series_observations(observations, series_id, period)
        run_concurrently(
            self.spark,
            lambda: self.best_years.replace(best_year(sum_by_year(observations))),
            lambda: self.series.replace(build_series_report(series_rows, records)),
            lambda: self.stats.replace(
                compute_range_stats(records, start_year, end_year)
            ),
        )

    def read(self) -> DataFrame:
        """Union all reports, identified by the ``report`` column. Unused columns are null."""
        best_years = self.best_years.read().selectExpr(
            "'best_year' AS report",
            "series_id",
            "best_year AS year",
            "max_value AS value",
        )
        series = self.series.read().selectExpr("'series' AS report", "*")
        stats = self.stats.read().selectExpr("'stats' AS report", "*")
        per_series = series.unionByName(best_years, allowMissingColumns=True)
        return per_series.unionByName(stats, allowMissingColumns=True)


def population_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    indicator: str = INDICATOR,
    country_code: str = COUNTRY_CODE,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Compute the mean and sample standard deviation of the values in a feed's latest snapshot."""
    snapshot = get_latest_feed_snapshot(
        read_snapshot_parts(spark, data_dir, ingested), indicator, country_code
    )
    return compute_range_stats(explode_snapshot_records(snapshot), start_year, end_year)


def yearly_sums(
    spark: SparkSession, data_dir: str, *, cleaned: str | None = None
) -> DataFrame:
    """Sum each series by year to produce the input for the best-year report."""
    return sum_by_year(read_observations(spark, data_dir, cleaned))


def best_year_per_series(
    spark: SparkSession, data_dir: str, *, cleaned: str | None = None
) -> DataFrame:
    """Return the highest yearly sum and the corresponding year for each series."""
    return best_year(yearly_sums(spark, data_dir, cleaned=cleaned))


def series_population_report(
    spark: SparkSession,
    data_dir: str,
    *,
    cleaned: str | None = None,
    ingested: str | None = None,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    indicator: str = INDICATOR,
    country_code: str = COUNTRY_CODE,
) -> DataFrame:
    """Return yearly values for one series and period, joined to the population where available."""
    series_rows = filter_series_observations(
        read_observations(spark, data_dir, cleaned), series_id, period
    )
    snapshot = get_latest_feed_snapshot(
        read_snapshot_parts(spark, data_dir, ingested), indicator, country_code
    )
    return build_series_report(series_rows, explode_snapshot_records(snapshot))


def run_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    cleaned: str | None = None,
    ingested: str | None = None,
    target: str | None = None,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    indicator: str = INDICATOR,
    country_code: str = COUNTRY_CODE,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Build and write all three reports. Nothing is written if either input is missing."""
    observations = read_observations(spark, data_dir, cleaned)
    snapshot = get_latest_feed_snapshot(
        read_snapshot_parts(spark, data_dir, ingested), indicator, country_code
    )
    reports = Reports(spark, target or new_scratch_path(spark, "reports"))
    reports.publish(
        observations,
        explode_snapshot_records(snapshot),
        series_id=series_id,
        period=period,
        start_year=start_year,
        end_year=end_year,
    )
    return reports.read()


def report_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    data_files: str,
    snapshot_folder: str,
    target: str | None = None,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Build and write all three reports directly from published files, without input tables.

    ``data_files`` is a TSV file, directory or glob pattern, and ``snapshot_folder`` contains one
    feed's JSON snapshots. Both are relative to ``data_dir``. Only the latest snapshot is read; if
    it is unreadable, nothing is written and ``MissingInputError`` is raised.
    """
    observations = read_delimited(spark, f"{data_dir}/{data_files}")
    snapshot_path = newest_file(spark, f"{data_dir}/{snapshot_folder}")
    if not (
        filesystem.size(spark, snapshot_path)
        and unreadable_json_files(spark, snapshot_path).isEmpty()
    ):
        raise MissingInputError(f"The newest snapshot, {snapshot_path}, is unreadable.")
    records = read_json_records(spark, snapshot_path, schema=RAW_RECORD_SCHEMA)
    reports = Reports(spark, target or new_scratch_path(spark, "reports"))
    reports.publish(
        observations,
        records.select(*cast_record_fields("year", "value", "country")),
        series_id=series_id,
        period=period,
        start_year=start_year,
        end_year=end_year,
    )
    return reports.read()
