"""Statistics, backfills, growth, forecasts and upserts for each feed's current yearly figures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.functions.numerals import SUM_DECIMALS, percent_change
from statmill.operators.aggregation import mean_stddev
from statmill.operators.changes import select_rows_to_upsert
from statmill.operators.ranking import latest_per_key
from statmill.plans.indicators.ingest import read_snapshots
from statmill.plans.reports.defaults import END_YEAR, START_YEAR
from statmill.sources.inputs import read_input
from statmill.sources.responses import (
    YEAR_RANGE_QUERY,
    check_responses,
    flatten_responses,
)
from statmill.sources.snapshots import (
    FEED_KEY,
    get_current_figures,
    get_latest_snapshots,
    explode_snapshot_records,
    with_figures,
)
from statmill.storage.scratch import materialize, new_scratch_path
from statmill.storage.tables import KeyedTable

FIGURE_KEYS = [*FEED_KEY, "year"]
FIGURE_SCHEMA = """
    indicator string, country_code string, year int, value bigint, starting_value bigint,
    requested_at timestamp_ntz, response_id bigint
"""


def feed_range_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Compute each feed's mean and sample standard deviation over a year range.

    Feeds with no values in the range are still included.
    """
    latest_snapshots = get_latest_snapshots(read_snapshots(spark, data_dir, ingested))
    value_in_range = F.when(F.col("year").between(start_year, end_year), F.col("value"))
    return mean_stddev(
        explode_snapshot_records(latest_snapshots, keep_empty=True),
        value_in_range,
        FEED_KEY,
    )


def backfill_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Build a backfill request for each year range missing from a feed's latest snapshot."""
    feeds = with_figures(
        get_latest_snapshots(read_snapshots(spark, data_dir, ingested))
    )
    expected_years = F.sequence(F.lit(start_year), F.lit(end_year), F.lit(1))
    missing_years = F.array_except(
        expected_years, F.coalesce(F.map_keys("figures"), F.array())
    )
    # Gaps and islands: year - position is constant within a run of consecutive missing years.
    return (
        feeds.select(*FEED_KEY, F.posexplode(missing_years).alias("position", "year"))
        .groupBy(*FEED_KEY, F.expr("year - position AS stretch"))
        .agg(F.min("year").alias("start_year"), F.max("year").alias("end_year"))
        .withColumn(
            "query", F.format_string(YEAR_RANGE_QUERY, "start_year", "end_year")
        )
        .drop("stretch")
    )


def indicator_growth(
    spark: SparkSession, data_dir: str, *, ingested: str | None = None
) -> DataFrame:
    """Compute year-over-year growth, and each country's share and rank per indicator and year.

    Window partitions stay small: one row per year of a single snapshot, or one row per country.
    """
    figures = get_current_figures(read_snapshots(spark, data_dir, ingested))
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("year")
    year_window = Window.partitionBy("indicator", "year")
    is_consecutive = F.col("year").cast("bigint") - F.lag("year").over(feed_window) == 1
    previous_value = F.when(is_consecutive, F.lag("value").over(feed_window))
    total = (
        F.sum(F.col("value").cast("decimal(20, 0)")).over(year_window).cast("double")
    )
    return figures.withColumn(
        "growth_pct", percent_change(F.col("value"), previous_value)
    ).withColumns(
        {
            "share": F.try_divide("value", total),
            "country_rank": F.rank().over(year_window.orderBy(F.desc("value"))),
        }
    )


def indicator_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    horizon: int = 3,
    min_years: int = 3,
) -> DataFrame:
    """Fit a least-squares trend line per feed and forecast ``horizon`` years past its last year."""
    trends = (
        get_current_figures(read_snapshots(spark, data_dir, ingested))
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("n_years"),
            F.max("year").alias("last_year"),
            F.regr_slope("value", "year").alias("slope"),
            F.avg("year").alias("mean_year"),
            F.avg("value").alias("mean_value"),
        )
        .filter(F.col("n_years") >= min_years)
    )
    forecast_steps = trends.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1)))
    )
    forecast = F.expr("mean_value + slope * (year - mean_year)")
    return forecast_steps.withColumn("year", F.try_add("last_year", "step")).select(
        *FIGURE_KEYS,
        "n_years",
        F.round("slope", SUM_DECIMALS).alias("slope"),
        F.round(forecast, SUM_DECIMALS).alias("forecast"),
    )


def upsert_indicator_values(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert newly fetched values into a figures table initialized from the latest snapshots.

    The latest response takes precedence, and nulls never overwrite existing values. Returns each
    figure marked as ``inserted``, ``updated`` or ``kept`` relative to the table's initial state.
    """
    target = target or new_scratch_path(spark, "figures")
    precedence = ["requested_at", "response_id", "value"]
    initial_figures = get_current_figures(
        read_snapshots(spark, data_dir, ingested)
    ).selectExpr(
        "*", "value AS starting_value", "NULL AS requested_at", "NULL AS response_id"
    )
    records = flatten_responses(
        check_responses(read_input(spark, data_dir, "api_responses"))
    )
    changes = records.select(*FIGURE_KEYS, *precedence).dropna()

    table = KeyedTable(spark, f"{target}/figures", FIGURE_KEYS, FIGURE_SCHEMA)
    stored, incoming = run_concurrently(
        spark,
        lambda: table.initialize(initial_figures).read(),
        lambda: materialize(latest_per_key(changes, FIGURE_KEYS, precedence)),
    )
    table.upsert(select_rows_to_upsert(stored, incoming, FIGURE_KEYS, precedence))
    return table.read().selectExpr(
        *FIGURE_KEYS,
        "value",
        """CASE WHEN starting_value IS NULL THEN 'inserted'
                WHEN starting_value <> value THEN 'updated'
                ELSE 'kept' END AS action""",
    )
