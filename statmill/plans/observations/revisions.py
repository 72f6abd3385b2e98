"""Processing of later releases that revise observations, withdraw them or add new quarters.

Versions of an observation are ranked by latest release time, then latest arrival time, then
highest value. A late-arriving older release therefore never overwrites a newer one.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.functions.numerals import STATISTIC_DECIMALS, SUM_DECIMALS
from statmill.functions.times import since_epoch, time_literal
from statmill.operators.changes import select_rows_to_upsert
from statmill.operators.joins import filter_by_keys, filter_tables_by_keys
from statmill.operators.ranking import latest_per_key
from statmill.operators.sequences import collapse_runs
from statmill.sources.inputs import input_path, read_input
from statmill.sources.observations import (
    OBSERVATION_KEY,
    PRECEDENCE,
    SERIES_YEAR,
    current_statements,
    get_current_observations,
    has_key,
    statements,
)
from statmill.storage import filesystem
from statmill.storage.scratch import materialize, new_scratch_path
from statmill.storage.tables import KeyedTable, LogTable, Table


def _read_observations_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "observations"),
        read_input(spark, data_dir, "observation_updates"),
    )


def merge_updates(
    spark: SparkSession, data_dir: str, *, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert later releases into a table that has one current value per series, year and period.

    Existing rows for the updated keys are looked up once for all batches, and each batch writes
    only changed rows. Rows without a key are quarantined. ``origin`` indicates whether a row
    comes from the ``base`` table or was later ``updated`` or ``inserted``.
    """
    target = target or new_scratch_path(spark, "merged")
    base, updates = _read_observations_and_updates(spark, data_dir)
    table = KeyedTable(
        spark,
        f"{target}/merged_observations",
        OBSERVATION_KEY,
        sorted_by=OBSERVATION_KEY,
    )
    missing_key_rows = base.unionByName(updates, allowMissingColumns=True).filter(
        ~has_key().eqNullSafe(True)
    )

    def initialize_if_missing() -> None:
        if not table.exists():
            table.initialize(
                get_current_observations(statements(base)).withColumn(
                    "in_base", F.lit(True)
                )
            )

    update_batches, _, _ = run_concurrently(
        spark,
        lambda: list(_split_by_arrival_time(updates, batches)),
        initialize_if_missing,
        lambda: Table(spark, f"{target}/keyless_observations").replace(
            missing_key_rows
        ),
    )
    start_commit = table.commits()[-1]
    matched_rows = materialize(
        filter_by_keys(table.read(), statements(updates).select(*OBSERVATION_KEY))
    )
    existing_rows = matched_rows
    for batch in update_batches:
        table.upsert(
            select_rows_to_upsert(
                existing_rows,
                statements(batch),
                OBSERVATION_KEY,
                PRECEDENCE,
                looked_up=True,
            )
        )
        # Upserted rows take precedence over the rows they replace, so no deduplication is needed.
        existing_rows = matched_rows.unionByName(table.upserted_since(start_commit))
    return table.read().selectExpr(
        *OBSERVATION_KEY,
        "value",
        "released_at",
        """CASE WHEN in_base IS NULL THEN 'inserted'
                WHEN received_at IS NOT NULL THEN 'updated'
                ELSE 'base' END AS origin""",
    )


def _split_by_arrival_time(updates: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the updates by ``received_at`` into batches of roughly equal size."""
    arrival_seconds = since_epoch(F.col("received_at")).cast("bigint")
    probabilities = [i / batches for i in range(batches)]
    boundaries = updates.select(arrival_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )[1:]
    for start, end in pairwise([float("-inf"), *sorted(set(boundaries)), float("inf")]):
        yield updates.filter((arrival_seconds > start) & (arrival_seconds <= end))


def revision_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each observation's values and their validity intervals."""
    all_versions = statements(*_read_observations_and_updates(spark, data_dir))
    value_runs = collapse_runs(
        all_versions,
        OBSERVATION_KEY,
        ["released_at"],
        "value",
        precedence=["received_at", "value"],
    )
    history = value_runs.selectExpr(
        *OBSERVATION_KEY,
        "run AS version",
        "value",
        "released_at AS valid_from",
        "valid_to",
    )
    table = Table(
        spark, f"{target or new_scratch_path(spark, 'revisions')}/revision_history"
    )
    return table.replace(history).read()


def observations_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: str | datetime = "2025-06-01 00:00:00",
) -> DataFrame:
    """Return a point-in-time view of the observations as of ``moment`` (UTC).

    An update becomes visible once it has been both released and received.
    """
    visible_at = F.greatest("released_at", "received_at")
    visible_versions = statements(
        *_read_observations_and_updates(spark, data_dir)
    ).filter(visible_at <= time_literal(moment))
    return current_statements(visible_versions).select(
        *OBSERVATION_KEY, "value", "released_at"
    )


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and size of revisions to first-published values, by year and period."""
    all_versions = statements(*_read_observations_and_updates(spark, data_dir))
    has_value = F.isnotnull("value")
    earliest_release_first = F.struct(
        -since_epoch(F.col("released_at")), "received_at", "value"
    )
    first_value = F.max(F.when(has_value, earliest_release_first)).value
    latest_value = F.max(F.when(has_value, F.struct(*PRECEDENCE))).value
    changes = (
        all_versions.groupBy(*OBSERVATION_KEY)
        .agg((latest_value - first_value).alias("change"))
        .filter("change IS NOT NULL")
    )

    revision = F.when(
        F.col("change") != 0, F.nullif(F.round("change", SUM_DECIMALS), F.lit(0.0))
    )
    return (
        changes.withColumn("revision", revision)
        .groupBy("year", "period")
        .agg(
            F.count("*").alias("n_keys"),
            F.count("revision").alias("n_revised"),
            F.round(F.avg("revision"), STATISTIC_DECIMALS).alias("mean_revision"),
            F.avg(F.abs("revision")).alias("mean_abs_revision"),
            F.max(F.abs("revision")).alias("max_abs_revision"),
        )
    )


def best_year_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the best-year report and return the series changed by later releases.

    The baseline observations, yearly sums and best years are stored once per input version.
    A refresh re-aggregates only the updated years, recomputes the best year only for the affected
    series, and writes only the report rows that changed.
    """
    target = target or new_scratch_path(spark, "best-years")
    base, updates = map(statements, _read_observations_and_updates(spark, data_dir))
    version = filesystem.get_version_token(spark, input_path(data_dir, "observations"))
    base_table = Table(spark, f"{target}/base_figures", sorted_by=OBSERVATION_KEY)
    if not base_table.has(version):
        base_table.replace(get_current_observations(base), version)
    base_sums = Table(spark, f"{target}/base_yearly_sums", sorted_by=SERIES_YEAR)
    base_sums.replace(
        _yearly_sums(base_table.read().filter("value IS NOT NULL")), version
    )
    base_report = Table(spark, f"{target}/base_best_years").replace(
        _best_years(base_sums.read()), version
    )
    report = KeyedTable(spark, f"{target}/best_years", ["series_id"])
    report.replace(base_report.read(), version)

    # Recompute any series whose report row has ever changed, even if its updates were removed.
    change_log = LogTable(spark, f"{target}/moved_series", "series_id string")
    latest_updates = materialize(current_statements(updates))
    affected_series = materialize(
        latest_updates.select("series_id").union(change_log.read()).distinct()
    )
    candidates = filter_by_keys(
        base_table.read(), latest_updates.select(*SERIES_YEAR)
    ).unionByName(latest_updates)
    # Each key has at most two rows, so deduplication and summing share one series-year shuffle.
    revised_rows = current_statements(candidates.repartition(*SERIES_YEAR))
    old_sums, old_best, stored_best = filter_tables_by_keys(
        [base_sums.read(), base_report.read(), report.read()], affected_series
    )
    new_best = _best_years(_merge_yearly_sums(old_sums, _yearly_sums(revised_rows)))
    comparison_df = materialize(
        _combine_reports_by_series(old=old_best, stored=stored_best, new=new_best)
    )
    stale_rows = comparison_df.filter("NOT stored <=> new")
    if not stale_rows.isEmpty():
        change_log.append(stale_rows)
        report.upsert(
            stale_rows.select("series_id", "new.*"), withdrawn=F.isnull("max_value")
        )
    return comparison_df.filter("NOT old <=> new").selectExpr(
        "series_id",
        "old.best_year AS old_year",
        "old.max_value AS old_value",
        "new.best_year AS new_year",
        "new.max_value AS new_value",
    )


def _yearly_sums(observations: DataFrame) -> DataFrame:
    """Return the rounded ``total`` per series and year, which is null if all values are null."""
    total = F.round(F.sum("value"), SUM_DECIMALS).alias("total")
    return observations.groupBy(*SERIES_YEAR).agg(total)


def _merge_yearly_sums(old_sums: DataFrame, revised_sums: DataFrame) -> DataFrame:
    """Upsert ``revised_sums`` into ``old_sums`` and drop years with a null total."""
    all_sums = old_sums.unionByName(
        revised_sums.withColumn("_restated", F.lit(True)), allowMissingColumns=True
    )
    # Each year has at most two totals, so deduplication and _best_years share a shuffle by series.
    latest_sums = latest_per_key(
        all_sums.repartition("series_id"), SERIES_YEAR, ["_restated"]
    )
    return latest_sums.filter("total IS NOT NULL").drop("_restated")


def _best_years(yearly_sums: DataFrame) -> DataFrame:
    """Return each series' highest ``total`` and its year, breaking ties by latest year."""
    best = yearly_sums.groupBy("series_id").agg(
        F.max(F.struct("total", "year")).alias("best")
    )
    return best.selectExpr(
        "series_id", "best.year AS best_year", "best.total AS max_value"
    )


def _combine_reports_by_series(**reports: DataFrame) -> DataFrame:
    """Combine the reports into one row per series, with a struct column named after each report."""
    struct_dfs = (
        report.select("series_id", F.struct("best_year", "max_value").alias(name))
        for name, report in reports.items()
    )
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    return unioned_df.groupBy("series_id").agg(
        *(F.max(name).alias(name) for name in reports)
    )
