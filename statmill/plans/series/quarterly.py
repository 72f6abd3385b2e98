"""Quarterly time series transforms: pivoting, ranking, growth rates, gap filling and rebasing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmill.functions.numerals import STATISTIC_DECIMALS, percent_change
from statmill.operators.ranking import top_per_group
from statmill.plans.reports.defaults import START_YEAR
from statmill.sources.inputs import read_input
from statmill.sources.observations import OBSERVATION_KEY, PERIODS, SERIES_YEAR
from statmill.sources.points import (
    COMPLETE_SUM,
    INDEX_DURATION,
    YEAR_VALUES,
    explode_series_arrays,
    read_pivoted_years,
    build_series_arrays,
    value_at,
    with_year_and_period,
    pivot_by_period,
)


def quarterly_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the observations to one row per series and year, with a column per period."""
    pivoted = pivot_by_period(
        read_input(spark, data_dir, "observations"), years=None, periods=PERIODS
    )
    return pivoted.withColumn(
        "n_quarters", F.size(F.array_compact(F.expr(YEAR_VALUES)))
    )


def top_complete_years(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return each series' top complete years, ranked by the sum of their deduplicated quarters."""
    complete_years = read_pivoted_years(spark, data_dir).dropna()
    yearly_sums = complete_years.selectExpr(
        *SERIES_YEAR, f"{COMPLETE_SUM} AS yearly_sum"
    )
    ranked = top_per_group(
        yearly_sums, ["series_id"], [F.desc("yearly_sum"), F.desc("year")], count
    )
    return ranked.select("series_id", "place", "year", "yearly_sum")


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QoQ and YoY growth and a four-quarter moving average for every index series.

    Gaps are not filled: any metric that depends on a missing quarter is null.
    """
    points = explode_series_arrays(
        build_series_arrays(
            read_pivoted_years(spark, data_dir, duration_code=INDEX_DURATION)
        )
    )
    value = F.col("value")
    return points.select(
        *OBSERVATION_KEY,
        value,
        percent_change(value, value_at(-1)).alias("qoq_pct"),
        percent_change(value, value_at(-4)).alias("yoy_pct"),
        ((value_at(-3) + value_at(-2) + value_at(-1) + value) / 4).alias("moving_mean"),
    )


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarters missing within each series, with forward-filled and interpolated values."""
    arrays = build_series_arrays(read_pivoted_years(spark, data_dir))
    # Only points adjacent to a missing quarter are needed; each gap is bounded by two of them.
    boundaries = explode_series_arrays(arrays).filter(
        value_at(-1).isNull() | value_at(1).isNull()
    )
    series_window = Window.partitionBy("series_id").orderBy("quarter")
    gaps = boundaries.select(
        "series_id",
        "quarter",
        F.col("value").alias("carried"),
        value_at(1).isNull().alias("before_gap"),
        (F.lead("quarter").over(series_window) - F.col("quarter") - 1).alias(
            "gap_length"
        ),
        (F.lead("value").over(series_window) - F.col("value")).alias("rise"),
    ).filter("before_gap AND gap_length > 0")

    missing = gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "gap_length")))
    interpolated = F.round(
        F.expr("carried + rise * step / (gap_length + 1)"), STATISTIC_DECIMALS
    )
    return with_year_and_period(
        missing.withColumn("quarter", F.expr("quarter + step"))
    ).select(
        *OBSERVATION_KEY, "gap_length", "carried", interpolated.alias("interpolated")
    )


def rebase_indexes(
    spark: SparkSession, data_dir: str, *, base_year: int = START_YEAR
) -> DataFrame:
    """Rebase every index series to average 100 in ``base_year``, so that they can be compared.

    Series that are missing a quarter of that year, or average 0 in it, are excluded.
    """
    arrays = build_series_arrays(
        read_pivoted_years(spark, data_dir, duration_code=INDEX_DURATION)
    )
    offset = (base_year - F.col("first_year")) * 4
    base_mean = F.round(
        sum(F.get("path", offset + q) for q in range(4)) / 4, STATISTIC_DECIMALS
    )
    points = explode_series_arrays(
        arrays.withColumn("base", base_mean).filter("base <> 0")
    )
    return points.selectExpr(*OBSERVATION_KEY, "value", "100 * value / base AS rebased")
