"""Reports that join each series to a yearly indicator for its country (population by default)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.numerals import STATISTIC_DECIMALS
from statmill.operators.aggregation import sum_by_period
from statmill.operators.joins import as_of_join, enrich_by_key
from statmill.operators.selection import filter_equals, select_and_rename
from statmill.plans.indicators.ingest import read_snapshots
from statmill.plans.reports.defaults import INDICATOR
from statmill.sources.inputs import read_input
from statmill.sources.observations import (
    OBSERVATION_KEY,
    SERIES_YEAR,
    parse_series_years,
    cast_observations,
)
from statmill.sources.points import COMPLETE_SUM, pivot_by_period
from statmill.sources.snapshots import (
    get_current_figures,
    get_latest_snapshots,
    explode_snapshot_records,
    with_figures,
)
from statmill.storage.scratch import broadcast_if_small, materialize

COUNTRY_YEAR = ["country_code", "year"]


def _with_country(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    country_lookup = read_input(spark, data_dir, "series_catalog").select(
        "series_id", "country_code"
    )
    return enrich_by_key(df, country_lookup, ["series_id"])


def enrich_with_population(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    indicator: str = INDICATOR,
) -> DataFrame:
    """Enrich observations with the population from the latest snapshot, by country and year."""
    observations = cast_observations(
        read_input(spark, data_dir, "observations")
    ).select(*OBSERVATION_KEY, "value")
    snapshots = filter_equals(
        read_snapshots(spark, data_dir, ingested), indicator=indicator
    )
    records = explode_snapshot_records(get_latest_snapshots(snapshots))
    population = broadcast_if_small(
        select_and_rename(records, COUNTRY_YEAR, {"value": "population"})
    )
    return enrich_by_key(
        _with_country(spark, data_dir, observations), population, COUNTRY_YEAR
    )


def population_as_of_release(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    indicator: str = INDICATOR,
) -> DataFrame:
    """Join each release's yearly sums to the population as of the release time.

    Only the country's latest snapshot at that time is used, even if it has no value for the year.
    """
    observations = cast_observations(
        parse_series_years(read_input(spark, data_dir, "observations"))
    )
    group_cols = [*SERIES_YEAR, "released_at"]
    sums = sum_by_period(observations, group_cols, "value", "yearly_sum").select(
        *group_cols, "yearly_sum"
    )
    sums_with_country = materialize(_with_country(spark, data_dir, sums))

    snapshots = filter_equals(
        read_snapshots(spark, data_dir, ingested), indicator=indicator
    )
    snapshot_history = snapshots.withColumnRenamed("last_modified", "released_at")
    sums_with_snapshot = as_of_join(
        sums_with_country,
        snapshot_history,
        ["country_code"],
        "released_at",
        "object_key",
    )
    population = with_figures(snapshots).select(
        "object_key", F.explode_outer("figures").alias("year", "population")
    )
    return enrich_by_key(sums_with_snapshot, population, ["object_key", "year"]).drop(
        "country_code"
    )


def series_population_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    indicator: str = INDICATOR,
    min_years: int = 3,
) -> DataFrame:
    """Correlate each series' complete-year sums with its country's population.

    The correlation is null if either variable is constant.
    """
    complete_years = pivot_by_period(
        read_input(spark, data_dir, "observations")
    ).dropna()
    sums = complete_years.selectExpr(*SERIES_YEAR, f"{COMPLETE_SUM} AS total")
    snapshots = filter_equals(
        read_snapshots(spark, data_dir, ingested), indicator=indicator
    )
    population = get_current_figures(snapshots)

    both_have_variance = F.expr("min(total) < max(total) AND min(value) < max(value)")
    pearson = F.expr(
        "try_divide(covar_pop(total, value), stddev_pop(total) * stddev_pop(value))"
    )
    return (
        _with_country(spark, data_dir, sums)
        .join(broadcast_if_small(population.drop("indicator")), COUNTRY_YEAR)
        .groupBy("series_id", "country_code")
        .agg(
            F.count("*").alias("n_years"),
            F.when(both_have_variance, F.round(pearson, STATISTIC_DECIMALS)).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_years") >= min_years)
    )
