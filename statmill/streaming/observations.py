"""Streaming jobs for observation updates, which may be late, duplicated or out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.operators.aggregation import sum_by_period
from statmill.operators.ranking import latest_per_key
from statmill.plans.reports.headline import best_year
from statmill.sources.inputs import read_input
from statmill.sources.observations import (
    OBSERVATION_KEY,
    PRECEDENCE,
    SERIES_YEAR,
    current_statements,
    get_current_observations,
    statements,
)
from statmill.storage.scratch import new_scratch_path
from statmill.storage.tables import KeyedTable, LogTable
from statmill.streaming.runner import DEFAULT_BATCHES, StreamRunner, deduplicate_stream
from statmill.streaming.views import refresh_keys

LATEST_VALUE_SCHEMA = """
    series_id string, year int, period string, value double, released_at timestamp_ntz,
    n_releases bigint
"""


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track the latest released value and the release count of each updated observation.

    Streaming aggregations do not support distinct counts, so releases are deduplicated separately,
    unioned with the statements and then counted.
    """
    target = target or new_scratch_path(spark, "value-stream")
    runner = StreamRunner(spark, data_dir, target, batches, state_partitions)
    statements_df = statements(runner.read("observation_updates"))
    release_key = [*OBSERVATION_KEY, "released_at"]
    releases = deduplicate_stream(statements_df.select(*release_key), *release_key)
    events = statements_df.select(
        *OBSERVATION_KEY, F.struct(*PRECEDENCE).alias("statement")
    ).unionByName(
        releases.select(*OBSERVATION_KEY, F.lit(True).alias("new_release")),
        allowMissingColumns=True,
    )
    latest_values = events.groupBy(*OBSERVATION_KEY).agg(
        F.max("statement").alias("winner"), F.count("new_release").alias("n_releases")
    )
    table = KeyedTable(
        spark, f"{target}/latest_values", OBSERVATION_KEY, LATEST_VALUE_SCHEMA
    )
    return runner.drain_into(
        latest_values.select(*OBSERVATION_KEY, "winner.*", "n_releases"), table
    )


def stream_best_year(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the best-year report from a stream of revisions and new quarters.

    A revision can lower the best year's sum, so all yearly sums are stored. Each batch recomputes
    the sums of the affected years, then the best year of each affected series.
    """
    target = target or new_scratch_path(spark, "best-year-stream")
    runner = StreamRunner(spark, data_dir, target, batches)
    statement_log = LogTable(spark, f"{target}/statements", sorted_by=SERIES_YEAR)
    sums = KeyedTable(
        spark, f"{target}/yearly_sums", SERIES_YEAR, sorted_by=SERIES_YEAR
    )
    report = KeyedTable(spark, f"{target}/best_years", ["series_id"])

    def initialize_tables() -> None:
        statements_df = statements(read_input(spark, data_dir, "observations"))
        if not statement_log.exists():
            statement_log.initialize(get_current_observations(statements_df))
        sums.initialize(
            _yearly_sums(statement_log.read()).filter("yearly_sum IS NOT NULL")
        )
        report.initialize(best_year(sums.read()))

    def process_batch(batch: DataFrame, label: str) -> None:
        history = statement_log.read()
        recompute_sums = partial(_recompute_yearly_sums, batch)
        recompute_best = partial(_recompute_best_years, batch)
        run_concurrently(
            spark,
            lambda: statement_log.append(batch, label),
            lambda: refresh_keys(
                sums, history, batch, recompute_sums, label, F.isnull("yearly_sum")
            ),
        )
        refresh_keys(
            report,
            sums.read_versions(),
            batch,
            recompute_best,
            label,
            F.isnull("max_value"),
        )

    updates, _ = run_concurrently(
        spark,
        lambda: runner.read("observation_updates"),
        initialize_tables,
    )
    runner.drain(statements(updates), process_batch, condense=current_statements)
    return report.read()


def _yearly_sums(observations: DataFrame) -> DataFrame:
    """Return the ``yearly_sum`` per series and year, which is null for years with no values."""
    sums = sum_by_period(observations, SERIES_YEAR, "value", "yearly_sum")
    return sums.select(*SERIES_YEAR, "yearly_sum")


def _recompute_yearly_sums(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    # An observation has at most one row per batch, so deduplication and sums share one shuffle.
    return _yearly_sums(
        current_statements(earlier.unionByName(batch).repartition(*SERIES_YEAR))
    )


def _recompute_best_years(batch: DataFrame, sum_versions: DataFrame) -> DataFrame:
    """Return the best year of each series in the batch; ``max_value`` is null if no sums remain."""
    # After compaction, a series whose sums were all deleted appears only in the batch.
    years = sum_versions.unionByName(
        batch.select(*SERIES_YEAR), allowMissingColumns=True
    )
    # Compaction leaves few versions per year, so both rankings share one shuffle by series.
    by_series = years.repartition("series_id")
    return best_year(latest_per_key(by_series, SERIES_YEAR, ["_commit", "yearly_sum"]))
