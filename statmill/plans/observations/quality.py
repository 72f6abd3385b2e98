"""Cleaning and data quality checks for raw observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.functions.numerals import SUM_DECIMALS, is_decimal, is_integer
from statmill.operators.cleaning import with_column_once
from statmill.operators.ranking import preview
from statmill.sources.inputs import read_input
from statmill.sources.observations import (
    OBSERVATION_KEY,
    PERIODS,
    PLAUSIBLE_YEARS,
    SERIES_YEAR,
    parse_observations,
    parse_series_years,
    cast_observations,
)
from statmill.sources.points import pivot_by_period
from statmill.storage.scratch import broadcast_if_small, materialize, new_scratch_path
from statmill.storage.tables import Table

CLEAN_TABLE = "clean_observations"
# The publisher's placeholder for a withheld value.
WITHHELD_MARKER = "-"


def clean_observations(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Trim and cast the raw observations and store the result for reuse. No rows are dropped."""
    target = target or new_scratch_path(spark, "observations")
    typed_df = cast_observations(read_input(spark, data_dir, "observations"))
    return Table(spark, f"{target}/{CLEAN_TABLE}").replace(typed_df).read()


def read_observations(
    spark: SparkSession, data_dir: str, cleaned: str | None
) -> DataFrame:
    """Read the observations stored under the ``cleaned`` path, or the raw input if it is None."""
    if cleaned is None:
        return read_input(spark, data_dir, "observations")
    return Table(spark, f"{cleaned}/{CLEAN_TABLE}").read()


def line_validation_status() -> Column:
    """Return a column with each raw row's first validation error, or ``ok`` if it is valid."""
    is_valid_year = is_integer("year") & F.col("year").try_cast("int").between(
        *PLAUSIBLE_YEARS
    )

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return (
        F.when(is_false_or_null(F.trim("series_id") != ""), "no_series")
        .when(is_false_or_null(is_valid_year), "bad_year")
        .when(is_false_or_null(F.trim("period").isin(*PERIODS)), "bad_period")
        .when(
            is_false_or_null(~F.trim("value").isin("", WITHHELD_MARKER)),
            "missing_value",
        )
        .when(~is_decimal("value"), "bad_value")
        .otherwise("ok")
    )


def validate_observations(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Split raw observations into valid and quarantine tables, and count rows by file and status.

    The counts are read back from both tables, so they also confirm that no rows were lost.
    """
    target = target or new_scratch_path(spark, "observations")
    raw_df = read_input(spark, data_dir, "observations")
    checked_df = with_column_once(raw_df, "verdict", line_validation_status())
    valid_df = checked_df.filter("verdict = 'ok'").withColumns(
        {
            "year": F.col("year").try_cast("int"),
            "value": F.col("value").try_cast("double"),
        }
    )
    valid_table = Table(spark, f"{target}/valid_observations")
    quarantine_table = Table(spark, f"{target}/quarantined_observations")
    run_concurrently(
        spark,
        lambda: valid_table.replace(
            cast_observations(valid_df.drop("verdict"), verbatim=["file_name"])
        ),
        lambda: quarantine_table.replace(checked_df.filter("verdict <> 'ok'")),
    )
    valid_statuses = valid_table.read().selectExpr("file_name", "'ok' AS verdict")
    statuses = valid_statuses.unionByName(
        quarantine_table.read().select("file_name", "verdict")
    )
    return statuses.groupBy("file_name", "verdict").agg(F.count("*").alias("n_rows"))


def preview_observations(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return up to ``count`` cleaned rows from each data file for manual inspection."""
    raw_df = read_input(spark, data_dir, "observations").select(
        "file_name", *OBSERVATION_KEY, "value"
    )
    preview_df = cast_observations(
        preview(raw_df, count, ["file_name"]), verbatim=["file_name"]
    )
    return preview_df.select("file_name", "row_no", *OBSERVATION_KEY, "value")


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys and flag those with conflicting values.

    Distinct counts are expensive and duplicates are rare, so a cheap first pass selects the
    series-years with more rows than distinct periods. It counts periods with a 64-bit bitmap;
    a hash collision only adds a false-positive candidate.
    """
    observations = parse_observations(read_input(spark, data_dir, "observations"))
    may_have_duplicates = F.expr(
        "count(*) > bit_count(bit_or(shiftleft(1L, pmod(hash(period), 64))))"
    )
    series_years = observations.groupBy(*SERIES_YEAR).agg(
        may_have_duplicates.alias("crowded")
    )
    candidate_years = materialize(series_years.filter("crowded").drop("crowded"))
    candidate_rows = observations.join(
        broadcast_if_small(candidate_years), SERIES_YEAR, "left_semi"
    )
    key_stats = candidate_rows.groupBy(*OBSERVATION_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return key_stats.filter("n_rows > 1").withColumn("conflict", F.col("n_values") > 1)


def annual_average_check(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.05
) -> DataFrame:
    """Find published annual means that differ from the four-quarter mean by over ``tolerance``.

    The default tolerance is the maximum error from rounding to one decimal place.
    """
    pivoted_df = pivot_by_period(
        read_input(spark, data_dir, "observations"), years=None, periods=PERIODS
    )
    quarterly_mean = F.expr("(q01 + q02 + q03 + q04) / 4")
    comparison_df = pivoted_df.select(
        *SERIES_YEAR,
        F.col("q05").alias("published"),
        F.round(quarterly_mean, SUM_DECIMALS).alias("computed"),
        F.round(F.col("q05") - quarterly_mean, SUM_DECIMALS).alias("difference"),
    )
    return comparison_df.filter(F.abs("difference") > tolerance)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with the data: flag unlisted or empty series and wrong year ranges."""
    observed_ranges = (
        parse_series_years(read_input(spark, data_dir, "observations"))
        .filter(F.col("year").between(*PLAUSIBLE_YEARS))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    catalog = read_input(spark, data_dir, "series_catalog").withColumn(
        "listed", F.lit(True)
    )
    return observed_ranges.join(catalog, "series_id", "full").selectExpr(
        "series_id",
        "coalesce(n_rows, 0) AS n_rows",
        "first_year",
        "last_year",
        """CASE WHEN listed IS NULL THEN 'unlisted'
                WHEN first_year IS NULL THEN 'no_data'
                WHEN begin_year = first_year AND end_year = last_year THEN 'ok'
                ELSE 'span_differs' END AS status""",
    )
