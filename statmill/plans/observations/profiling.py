"""Single-scan data profiling of the full observations table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.numerals import to_decimal
from statmill.sources.inputs import read_input
from statmill.sources.observations import parse_series_years

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series count per year, plus a grand total row with a null year.

    Each task shuffles only one HyperLogLog sketch per year.
    """
    yearly_sketches = (
        parse_series_years(read_input(spark, data_dir, "observations"))
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("series_id", SKETCH_BITS).alias("series"),
        )
    )
    grand_total = yearly_sketches.agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.hll_union_agg("series").alias("series"),
    )
    return yearly_sketches.unionByName(grand_total, allowMissingColumns=True).select(
        "year", "n_rows", F.hll_sketch_estimate("series").alias("approx_series")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles for each measure code and duration code."""
    values = read_input(spark, data_dir, "observations").select(
        F.trim("series_id").alias("series_id"), to_decimal("value").alias("value")
    )
    group_cols = ["measure_code", "duration_code"]
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        values.join(read_input(spark, data_dir, "series_catalog"), "series_id")
        .groupBy(*group_cols)
        .agg(F.count("value").alias("n_values"), quantiles.alias("quantiles"))
        .filter("n_values > 0")
        .select(
            *group_cols,
            "n_values",
            *(F.get("quantiles", i).alias(q) for i, q in enumerate(QUANTILES))
        )
    )


def frequent_series(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find series that account for at least ``min_percent`` of all rows and therefore skew sums.

    Map-side aggregation keeps the shuffle small enough to use exact counts.
    """
    counts = (
        read_input(spark, data_dir, "observations")
        .groupBy(F.trim("series_id").alias("series_id"))
        .agg(F.count("*").alias("approx_rows"))
        .filter("series_id <> ''")
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    return counts_with_total.filter(
        F.col("approx_rows") * 100 >= F.col("total_rows") * min_percent
    )
