"""Headline reports, generated once for each snapshot announced on the queue."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import cached, run_concurrently
from statmill.operators.aggregation import mean_stddev
from statmill.operators.joins import enrich_by_key
from statmill.operators.selection import filter_equals, select_and_rename
from statmill.plans.indicators.ingest import read_snapshot_parts
from statmill.plans.reports.defaults import (
    COUNTRY_CODE,
    END_YEAR,
    INDICATOR,
    PERIOD,
    SERIES_ID,
    START_YEAR,
)
from statmill.plans.reports.headline import (
    STATISTIC_NAMES,
    best_year,
    filter_series_observations,
    sum_by_year,
)
from statmill.sources.inputs import input_path, read_input
from statmill.sources.snapshots import (
    filter_object_created_events,
    parse_raw_records,
    explode_snapshot_records,
)
from statmill.storage import filesystem
from statmill.storage.scratch import broadcast_if_small, materialize, new_scratch_path
from statmill.storage.tables import KeyedTable, LogTable, Table
from statmill.streaming.runner import DEFAULT_BATCHES, StreamRunner

STATS_SCHEMA = "object_key string, mean_population double, stddev_population double"
QUARANTINE_SCHEMA = "object_key string, body string"
SERIES_SCHEMA = """
    object_key string, series_id string, year int, period string, value double, population bigint
"""


@dataclass
class SnapshotReports:
    """Reports for every announced snapshot, stored as tables in the ``target`` directory.

    Announced keys are persisted, so a message may arrive before its snapshot. Statistics are
    written last and mark a snapshot as processed.
    """

    spark: SparkSession
    target: str
    series_id: str = SERIES_ID
    period: str = PERIOD
    start_year: int = START_YEAR
    end_year: int = END_YEAR

    def __post_init__(self):
        spark, target = self.spark, self.target
        self.announced = LogTable(spark, f"{target}/announced", "object_key string")
        self.stats = LogTable(spark, f"{target}/population_stats", STATS_SCHEMA)
        self.series = KeyedTable(
            spark, f"{target}/series_reports", ["object_key"], SERIES_SCHEMA
        )
        self.set_aside = LogTable(
            spark, f"{target}/snapshots_without_records", QUARANTINE_SCHEMA
        )
        self.best_years = Table(spark, f"{target}/best_years")

    def follow(
        self, queue_dir: str, feed: DataFrame, data_dir: str, batches: int
    ) -> None:
        """Process the messages in ``queue_dir`` for the snapshots in ``feed``.

        Observations in ``data_dir`` are read only if a snapshot is pending or they have changed.
        """
        runner = StreamRunner(self.spark, queue_dir, self.target, batches)
        observations = read_input(self.spark, data_dir, "observations")
        load_series = cache(
            lambda: materialize(
                filter_series_observations(observations, self.series_id, self.period)
            )
        )

        def process_pending(keys: DataFrame) -> None:
            processed = self.stats.read().unionByName(
                self.set_aside.read(), allowMissingColumns=True
            )
            pending_keys = broadcast_if_small(
                keys.join(processed, "object_key", "left_anti")
            )
            snapshots = feed.join(pending_keys, "object_key", "left_semi").select(
                "object_key",
                "body",
                F.isnotnull(F.get(parse_raw_records(), 0)).alias("has_records"),
            )
            with cached(snapshots) as n_snapshots:
                if n_snapshots:
                    self._report(snapshots, load_series())

        def process_batch(keys: DataFrame, label: str) -> None:
            run_concurrently(
                self.spark,
                lambda: self.announced.append(keys, label),
                lambda: process_pending(keys),
            )

        def consume_queue() -> None:
            if self.announced.exists():
                process_pending(self.announced.read())
            keys = filter_object_created_events(runner.read("queue_messages")).select(
                "object_key"
            )
            runner.drain(keys, process_batch, condense=lambda batch: batch.distinct())

        version = filesystem.get_version_token(
            self.spark, input_path(data_dir, "observations")
        )
        best_years = best_year(sum_by_year(observations))
        run_concurrently(
            self.spark,
            consume_queue,
            lambda: self.best_years.replace(best_years, version),
        )

    def _report(self, snapshots: DataFrame, observations: DataFrame) -> None:
        records = explode_snapshot_records(snapshots.filter("has_records"))
        run_concurrently(
            self.spark,
            lambda: self.series.upsert(_build_series_reports(observations, records)),
            lambda: self.set_aside.append(snapshots.filter("NOT has_records")),
        )
        value_in_range = F.when(
            F.col("year").between(self.start_year, self.end_year), F.col("value")
        )
        snapshot_stats = mean_stddev(records, value_in_range, ["object_key"])
        self.stats.append(
            select_and_rename(snapshot_stats, ["object_key"], STATISTIC_NAMES)
        )


def reports_on_arrival(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    indicator: str = INDICATOR,
    country_code: str = COUNTRY_CODE,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Report on each announced snapshot of a feed once, even with duplicate or late messages.

    Each snapshot produces statistics and a series report; those without records are quarantined.
    The best-year report is independent of snapshots and is rebuilt only when the observations have
    changed. Returns all series reports so far, joined with their snapshot's statistics.
    """
    target = target or new_scratch_path(spark, "report-stream")
    snapshots = read_snapshot_parts(spark, data_dir, ingested)
    feed = filter_equals(snapshots, indicator=indicator, country_code=country_code)
    reports = SnapshotReports(spark, target, series_id, period, start_year, end_year)
    reports.follow(data_dir, feed, data_dir, batches)
    return reports.series.read().join(reports.stats.read(), "object_key")


def _build_series_reports(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Build the series report for each snapshot in ``records``.

    Observations span few distinct years, so the population is first looked up per snapshot and
    year, then joined to the observations on year.
    """
    years = observations.agg(F.collect_set(F.struct("year"))).scalar()
    snapshot_years = records.select("object_key").distinct().withColumn("years", years)
    population = select_and_rename(
        records, ["object_key", "year"], {"value": "population"}
    )
    enriched = enrich_by_key(
        snapshot_years.select("object_key", F.inline("years")),
        population,
        ["object_key", "year"],
    ).withColumnRenamed("year", "asked_year")
    return observations.join(
        enriched, F.col("year").eqNullSafe(F.col("asked_year"))
    ).drop("asked_year")
