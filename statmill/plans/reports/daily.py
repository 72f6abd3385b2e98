"""The whole daily job, from the fetched pages, files and responses to the three reports."""

import hashlib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.plans.indicators.ingest import SnapshotStore, upsert_snapshots
from statmill.plans.mirror.contents import refresh_files
from statmill.plans.mirror.sync import Mirror
from statmill.plans.reports.defaults import (
    COUNTRY_CODE,
    END_YEAR,
    INDICATOR,
    PERIOD,
    SERIES_ID,
    START_YEAR,
)
from statmill.plans.reports.headline import Reports
from statmill.sources.data_files import CURRENT_SUFFIX, filter_data_files
from statmill.sources.inputs import read_input
from statmill.sources.listings import MIRRORED_SUFFIXES
from statmill.sources.snapshots import (
    get_latest_feed_snapshot,
    explode_snapshot_records,
)
from statmill.storage.scratch import new_scratch_path
from statmill.storage.tables import LogTable


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
    since: str | datetime | None = None,
    suffixes: Sequence[str] = MIRRORED_SUFFIXES,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    indicator: str = INDICATOR,
    country_code: str = COUNTRY_CODE,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Sync the mirror and ingest the indicators, then report from what they have committed.

    ``run_id`` names the run, by default after today's date in UTC. A run that was stopped skips its
    finished stages if it is started again with the same id and options; any other call starts
    afresh. Only new responses and changed files are parsed, and ``since`` spares the ingest even
    the ids of earlier requests.
    """
    target = target or new_scratch_path(spark, "daily")
    run_id = run_id or datetime.now(UTC).date().isoformat()
    mirror = Mirror(spark, f"{target}/mirror")
    store = SnapshotStore(spark, f"{target}/indicators")
    reports = Reports(spark, f"{target}/reports")

    def sync() -> None:
        mirror.sync_from(data_dir, suffixes)

    def ingest() -> None:
        store.ingest(read_input(spark, data_dir, "api_responses"), since)

    def report() -> None:
        earlier = read_input(spark, data_dir, "snapshot_files", optional=True)
        snapshots = upsert_snapshots(earlier, store.parts.read())
        files = filter_data_files(mirror.objects.read(), [CURRENT_SUFFIX])
        snapshot, observations = run_concurrently(
            spark,
            lambda: get_latest_feed_snapshot(snapshots, indicator, country_code),
            lambda: refresh_files(files, f"{target}/observations"),
        )
        reports.publish(
            observations,
            explode_snapshot_records(snapshot),
            series_id=series_id,
            period=period,
            start_year=start_year,
            end_year=end_year,
        )

    def log_of(stage: Callable[[], None]) -> LogTable:
        return LogTable(spark, f"{target}/finished/{stage.__name__}")

    sources = (run_id, data_dir, since, list(suffixes), indicator, country_code)
    options = repr((*sources, series_id, period, start_year, end_year)).encode()
    this_run = (
        f"{len(log_of(report).commits())}-{hashlib.sha256(options).hexdigest()[:16]}"
    )

    def once(stage: Callable[[], None]) -> None:
        finished = log_of(stage).commits()
        if not (finished and finished[-1].label.startswith(this_run)):
            stage()
            note = [
                F.lit(run_id).alias("run_id"),
                F.current_timestamp().alias("finished_at"),
            ]
            log_of(stage).append(
                spark.range(0, 1, 1, 1).select(*note), f"{this_run}-{len(finished)}"
            )

    run_concurrently(spark, lambda: once(sync), lambda: once(ingest))
    once(report)
    return reports.read()
