"""Outlier detection, seasonal adjustment and structural break detection for time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmill.functions.numerals import STATISTIC_DECIMALS, SUM_DECIMALS
from statmill.operators.joins import enrich_by_key
from statmill.sources.inputs import read_input
from statmill.sources.observations import (
    OBSERVATION_KEY,
    PLAUSIBLE_YEARS,
    QUARTERS,
    parse_observations,
)
from statmill.sources.points import (
    INDEX_DURATION,
    explode_series_arrays,
    read_pivoted_years,
    build_series_arrays,
    value_at,
)
from statmill.storage.scratch import materialize, new_scratch_path
from statmill.storage.tables import Table

# Catalog code for series that are not seasonally adjusted.
UNADJUSTED = "U"
# Weights of the 2x4 centred moving average that removes quarterly seasonality, by quarter offset.
TREND_WEIGHTS = {-2: 1, -1: 2, 0: 2, 1: 2, 2: 1}
# 75% of Gaussian noise falls within this many standard deviations of zero.
UPPER_QUARTILE_SIGMAS = 1.15
# With fewer first differences for a quarter, the median could reflect a break, not seasonality.
MIN_SEASONAL_STEPS = 4


def value_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 6.0, min_points: int = 8
) -> DataFrame:
    """Flag values more than ``threshold`` median absolute deviations from their series' median."""
    series_window = Window.partitionBy("series_id")
    series_arrays = build_series_arrays(read_pivoted_years(spark, data_dir)).filter(
        F.col("n_points") >= min_points
    )
    abs_deviation = F.abs(F.col("value") - F.col("median"))
    cutoff = F.col("mad") * threshold
    points_with_stats = (
        explode_series_arrays(series_arrays)
        .select(
            *OBSERVATION_KEY,
            "value",
            F.median("value").over(series_window).alias("median"),
        )
        .withColumn("mad", F.median(abs_deviation).over(series_window))
    )
    # Rounding is slow, so first filter out points that cannot exceed the cutoff even when rounded.
    candidates = points_with_stats.filter(
        abs_deviation > cutoff - (threshold + 3) * 10.0**-SUM_DECIMALS
    )
    rounded_df = candidates.withColumns(
        {c: F.round(c, SUM_DECIMALS) for c in ("median", "mad")}
    )
    is_outlier = F.round(abs_deviation, SUM_DECIMALS) > F.round(cutoff, SUM_DECIMALS)
    return rounded_df.filter((F.col("mad") != 0) & is_outlier)


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove quarterly seasonality from unadjusted series using classical additive decomposition.

    A series is excluded if any quarter of the year never has a complete five-point trend window.
    """
    points = explode_series_arrays(
        build_series_arrays(read_pivoted_years(spark, data_dir, seasonal=UNADJUSTED))
    )
    weighted_sum = sum(
        value_at(offset) * weight for offset, weight in TREND_WEIGHTS.items()
    )
    trend = weighted_sum / sum(TREND_WEIGHTS.values())
    points_with_trend = points.select(
        *OBSERVATION_KEY, "quarter", "value", trend.alias("trend")
    )

    series_window = Window.partitionBy("series_id")
    seasonal_effects = [
        F.avg(F.expr(f"if(period = '{q}', value - trend, NULL)")).over(series_window)
        for q in QUARTERS
    ]
    seasonal_expr = (
        "effects[quarter % 4] - (effects[0] + effects[1] + effects[2] + effects[3]) / 4"
    )
    components = (
        points_with_trend.withColumn("effects", F.array(*seasonal_effects))
        .withColumn("seasonal", F.expr(seasonal_expr))
        .filter("seasonal IS NOT NULL")
        .withColumn("adjusted", F.expr("value - seasonal"))
    )
    rounded_cols = (
        F.round(c, STATISTIC_DECIMALS).alias(c)
        for c in ("trend", "seasonal", "adjusted")
    )
    return components.select(*OBSERVATION_KEY, "value", *rounded_cols)


def series_break_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    threshold: float = 6.0,
    hold: int = 4,
) -> DataFrame:
    """Detect persistent level shifts, such as methodology changes, that make years incomparable.

    A break is a jump of more than ``threshold`` times the series' noise level after removing drift
    and seasonality. It must also persist: the ``hold`` points starting at the jump must all be at
    least half the jump away from each of the preceding ``hold`` points. This rules out one-off
    spikes such as a misplaced decimal point. Index series use ratios and report ``shift`` in
    ``percent``; other series use differences and report it in ``points``.

    Series without quarterly data fall back to annual means. Series with fewer than ``2 * hold``
    points are too short to evaluate and are listed in ``unjudged_series`` under ``target``.
    """
    duration_codes = read_input(spark, data_dir, "series_catalog").select(
        "series_id", "duration_code"
    )
    observations = parse_observations(read_input(spark, data_dir, "observations"))
    points = materialize(
        _with_annual_fallback(read_pivoted_years(spark, data_dir), observations)
    )
    point_counts = points.groupBy("series_id").agg(F.count("*").alias("n_points"))
    observed_series = enrich_by_key(
        observations.select("series_id").distinct(), point_counts, ["series_id"]
    )
    short_series = observed_series.fillna(0).filter(F.col("n_points") < 2 * hold)
    Table(
        spark, f"{target or new_scratch_path(spark, 'breaks')}/unjudged_series"
    ).replace(short_series)

    series_window = Window.partitionBy("series_id")
    use_log_scale = F.col("duration_code").eqNullSafe(INDEX_DURATION) & (
        F.min("value").over(series_window) > 0
    )
    residuals = _with_residual_levels(
        enrich_by_key(points, duration_codes, ["series_id"]).withColumn(
            "relative", use_log_scale
        )
    )
    ordered_window = series_window.orderBy("quarter")
    before_window = ordered_window.rowsBetween(-hold, -1)
    after_window = ordered_window.rowsBetween(0, hold - 1)
    jumps = residuals.withColumns(
        {
            "value_before": F.lag("value").over(ordered_window),
            "jump": F.col("level") - F.lag("level").over(ordered_window),
            "quarters": F.col("quarter") - F.lag("quarter").over(ordered_window),
            "support": F.count("*").over(ordered_window.rowsBetween(-hold, hold - 1)),
            "clearance": F.greatest(
                F.min("level").over(after_window) - F.max("level").over(before_window),
                F.min("level").over(before_window) - F.max("level").over(after_window),
            ),
        }
    ).withColumn("pace", F.abs("jump") / F.col("quarters"))
    noise_scale = F.percentile("pace", 0.75).over(series_window) / UPPER_QUARTILE_SIGMAS
    # The noise floor prevents rounding error from being flagged as a break in a noise-free series.
    scored_df = jumps.withColumn(
        "score", F.col("pace") / F.greatest(noise_scale, F.lit(10.0**-SUM_DECIMALS))
    )
    is_persistent = (F.col("support") == 2 * hold) & (
        F.col("clearance") >= F.abs("jump") / 2
    )
    return scored_df.filter(
        is_persistent & (F.col("score") > threshold) & ~F.isnan("score")
    ).selectExpr(
        *OBSERVATION_KEY,
        "value_before",
        "value AS value_after",
        f"round(if(relative, 100 * expm1(jump), jump), {SUM_DECIMALS}) AS shift",
        "if(relative, 'percent', 'points') AS unit",
        "round(score, 3) AS score",
    )


def _with_annual_fallback(
    pivoted_years: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return quarterly points, using each year's highest annual mean for series that have none."""
    quarterly_points = explode_series_arrays(build_series_arrays(pivoted_years)).select(
        *OBSERVATION_KEY, "quarter", "value"
    )
    annual_means = observations.filter("period = 'Q05' AND value IS NOT NULL")
    annual_points = (
        annual_means.filter(F.col("year").between(*PLAUSIBLE_YEARS))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("value").alias("value"))
        .join(quarterly_points.select("series_id").distinct(), "series_id", "left_anti")
    )
    return quarterly_points.unionByName(
        annual_points.withColumn("quarter", 4 * F.col("year"))
    )


def _with_residual_levels(points: DataFrame) -> DataFrame:
    """Add ``level``, each point's residual after removing its series' drift and seasonality.

    The expected change for each quarter is the median difference between consecutive quarters.
    With too few samples, differences across gaps are included; if there are still too few, the
    series' overall drift is used.
    """
    series_window = Window.partitionBy("series_id")
    ordered_window = series_window.orderBy("quarter")
    scaled_value = F.when(F.col("relative"), F.ln("value")).otherwise(F.col("value"))
    differences = points.withColumns(
        {
            "step": scaled_value - F.lag(scaled_value).over(ordered_window),
            "gap": F.col("quarter") - F.lag("quarter").over(ordered_window),
        }
    ).withColumn("drift", F.median(F.expr("step / gap")).over(series_window))

    def estimate_step(condition: str) -> Column:
        adjusted_step = F.expr(f"if({condition}, step - drift * (gap - 1), NULL)")
        return F.when(
            F.count(adjusted_step).over(series_window) >= MIN_SEASONAL_STEPS,
            F.median(adjusted_step).over(series_window),
        )

    expected_steps = {
        q: F.coalesce(
            estimate_step(f"period = '{q}' AND gap = 1"),
            estimate_step(f"period = '{q}'"),
            "drift",
        )
        for q in QUARTERS
    }
    expected_level = sum(
        F.col(q) * F.expr(f"year + int(period >= '{q}')") for q in QUARTERS
    )
    residuals = differences.withColumns(expected_steps).withColumn(
        "level", scaled_value - expected_level
    )
    return residuals.drop("step", "gap", "drift", *QUARTERS)
