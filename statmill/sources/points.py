"""Build quarterly time series of *points*: one valid value per series and calendar quarter.

A point comes from a row with a series ID, a plausible year and a decimal value. Duplicates are
resolved by latest release, then by highest value. However often a series is republished, it has at
most 800 points, so steps downstream of ``pivot_by_period`` can safely treat a series as one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.numerals import SUM_DECIMALS
from statmill.operators.cleaning import with_column_once
from statmill.operators.selection import filter_equals, filter_range
from statmill.sources.inputs import read_input
from statmill.sources.observations import (
    PLAUSIBLE_YEARS,
    QUARTERS,
    SERIES_YEAR,
    parse_observations,
)

# The catalog's duration code for index levels. The other codes denote percent changes.
INDEX_DURATION = "3"

YEAR_VALUES = "array(q01, q02, q03, q04)"
# Null unless the year has all four quarters.
COMPLETE_SUM = f"round(q01 + q02 + q03 + q04, {SUM_DECIMALS})"
PARTIAL_SUM = (
    f"round(nvl(q01, 0) + nvl(q02, 0) + nvl(q03, 0) + nvl(q04, 0), {SUM_DECIMALS})"
)


def filter_observations(
    raw: DataFrame,
    years: tuple[int, int] | None = PLAUSIBLE_YEARS,
    periods: Sequence[str] = QUARTERS,
) -> DataFrame:
    """Parse observations and filter to the given periods and year range, keeping null values."""
    observations = parse_observations(raw).filter(F.col("period").isin(*periods))
    return filter_range(observations, "year", *years) if years else observations


def pivot_by_period(
    raw: DataFrame,
    years: tuple[int, int] | None = PLAUSIBLE_YEARS,
    periods: Sequence[str] = QUARTERS,
    series: DataFrame | None = None,
) -> DataFrame:
    """Pivot to one row per series and year with data, and a column per period (``q01``, ...).

    Both aggregations use fixed-width buffers, so they run as hash aggregates without a sort, and
    the first pre-aggregates each year's rows before the shuffle. If the optional ``series`` filter
    is small enough to broadcast, Spark pushes the semi join down to the scan.
    """
    period_columns = [period.lower() for period in periods]
    per_release = (
        filter_observations(raw, years, periods)
        .groupBy(*SERIES_YEAR, "released_at")
        .agg(
            *(
                F.expr(f"max(if(period = '{p}', value, NULL)) AS {p.lower()}")
                for p in periods
            )
        )
    )
    latest = per_release.groupBy(*SERIES_YEAR).agg(
        *(
            F.expr(f"max_by({c}, if({c} IS NULL, NULL, released_at)) AS {c}")
            for c in period_columns
        )
    )
    if series is not None:
        latest = latest.join(series, "series_id", "left_semi")
    return latest.dropna(how="all", subset=period_columns)


def read_pivoted_years(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
    **filters: str,
) -> DataFrame:
    """Read and pivot observations, optionally only for series matching the catalog ``filters``."""
    catalog = None
    if filters:
        catalog = filter_equals(
            read_input(spark, data_dir, "series_catalog"), **filters
        )
    return pivot_by_period(
        read_input(spark, data_dir, "observations"), years, series=catalog
    )


def build_series_arrays(pivoted: DataFrame) -> DataFrame:
    """Collect each series into a ``path`` array: a value or null per quarter from ``first_year``."""
    per_series = pivoted.groupBy("series_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.expr("count(q01) + count(q02) + count(q03) + count(q04) AS n_points"),
        F.expr(f"map_from_entries(collect_list(struct(year, {YEAR_VALUES}))) AS years"),
    )
    return per_series.selectExpr(
        "series_id",
        "first_year",
        "n_points",
        """flatten(transform(
               sequence(first_year, last_year),
               year -> if(map_contains_key(years, year), years[year], array_repeat(double(NULL), 4))
           )) AS path""",
    )


def explode_series_arrays(arrays: DataFrame) -> DataFrame:
    """Explode to a row per point with ``position``, ``quarter``, ``year``, ``period``, ``value``.

    The rows stay partitioned by series, so windows over a series need no further shuffle.
    """
    exploded = arrays.select("*", F.posexplode_outer("path").alias("position", "value"))
    points = exploded.filter("value IS NOT NULL")
    return with_year_and_period(
        points.withColumn("quarter", F.expr("first_year * 4 + position"))
    )


def value_at(offset: int) -> Column:
    """Return the value ``offset`` quarters after a row of ``explode_series_arrays``, or null."""
    return F.expr(f"get(path, position + {offset})")


def with_year_and_period(df: DataFrame) -> DataFrame:
    """Derive ``year`` and ``period`` from ``quarter``, the number of quarters since year 0."""
    return df.withColumns(
        {
            "year": F.expr("int(quarter DIV 4)"),
            "period": F.expr("concat('Q0', quarter % 4 + 1)"),
        }
    )


def build_series_profiles(raw: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Build each series' ``profile``: the z-scores of its quarterly values over a range of years.

    Series that are constant or are missing any quarter in the range are excluded.
    """
    n_quarters = 4 * (last_year - first_year + 1)
    arrays = build_series_arrays(pivot_by_period(raw, (first_year, last_year))).filter(
        f"n_points = {n_quarters}"
    )
    total = F.expr("aggregate(path, 0D, (total, value) -> total + value)")
    sum_sq = F.expr(
        "aggregate(path, 0D, (total, value) -> total + pow(value - mean, 2))"
    )
    has_variance = F.array_min("path") < F.array_max("path")
    arrays = with_column_once(arrays, "mean", total / n_quarters)
    arrays = with_column_once(
        arrays, "spread", F.when(has_variance, F.sqrt(sum_sq / (n_quarters - 1)))
    )
    return arrays.filter("spread > 0 AND spread < double('inf')").selectExpr(
        "series_id", "transform(path, value -> (value - mean) / spread) AS profile"
    )
