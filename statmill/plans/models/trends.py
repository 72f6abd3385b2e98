"""Trends and forecasts of the index series.

Each Spark task receives a batch of complete series, at most 800 quarters each. NumPy operations are
vectorized across the batch, with one column per series.
"""

import logging
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.sources.observations import OBSERVATION_KEY, PLAUSIBLE_YEARS
from statmill.sources.points import (
    INDEX_DURATION,
    explode_series_arrays,
    read_pivoted_years,
    build_series_arrays,
)
from statmill.storage.scratch import new_scratch_path
from statmill.storage.tables import Table

logger = logging.getLogger(__name__)

# Changes above this multiple of the median absolute change are excluded from drift and seasonality.
OUTLIER_STEP_FACTOR = 8
# A value this many times above or below the recent median is treated as a decimal point error.
SLIP_FACTOR = 4
RECENT_QUARTERS = 16


def trend_cycle_split(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothing: float = 1600.0,
    min_points: int = 12,
) -> DataFrame:
    """Compute the Hodrick-Prescott trend of every index series; the residual is the cycle."""

    @F.pandas_udf("array<double>")
    def compute_trends(series_batch: pd.Series) -> pd.Series:
        trends = hodrick_prescott(_to_padded_matrix(series_batch), smoothing).T
        return pd.Series(
            [trend[: len(values)] for trend, values in zip(trends, series_batch)]
        )

    series_arrays = build_series_arrays(
        read_pivoted_years(spark, data_dir, duration_code=INDEX_DURATION)
    )
    eligible_series = series_arrays.where(F.col("n_points") >= max(min_points, 2))
    fitted = eligible_series.withColumn("trends", compute_trends("path"))
    return explode_series_arrays(fitted).selectExpr(
        *OBSERVATION_KEY, "value", "trends[position] AS trend"
    )


def series_forecast(
    spark: SparkSession, data_dir: str, *, target: str | None = None, year: int = 2024
) -> DataFrame:
    """Forecast the quarters of ``year`` for each index series with four complete preceding years.

    ``year`` itself is held out for evaluation. The median absolute errors of the model and of a
    seasonal naive baseline (the previous year's values) are saved with the forecasts and logged.
    """

    @F.pandas_udf("array<double>")
    def compute_forecasts(histories: pd.Series) -> pd.Series:
        end_aligned = _to_padded_matrix(history[::-1] for history in histories)[::-1]
        return pd.Series(list(forecast_year(end_aligned).T))

    target = target or new_scratch_path(spark, "forecasts")
    pivoted_years = read_pivoted_years(
        spark, data_dir, (PLAUSIBLE_YEARS[0], year), duration_code=INDEX_DURATION
    )
    recent_values = F.array_compact(
        F.slice("history", -RECENT_QUARTERS, RECENT_QUARTERS)
    )
    series = (
        build_series_arrays(pivoted_years)
        .withColumn("known", (year - F.col("first_year")) * 4)
        .withColumn("history", F.slice("path", 1, "known"))
        .where(
            (F.size("path") >= F.col("known"))
            & (F.size(recent_values) == RECENT_QUARTERS)
        )
        .withColumn("forecasts", compute_forecasts("history"))
    )
    forecasts = series.selectExpr(
        "*", "posexplode_outer(forecasts) AS (q, forecast)"
    ).selectExpr(
        "series_id",
        "concat('Q0', q + 1) AS period",
        "forecast",
        "get(path, known + q) AS actual",
        "get(path, known + q - 4) AS baseline",
    )
    saved_forecasts = Table(spark, f"{target}/forecasts").replace(forecasts).read()

    errors = saved_forecasts.agg(
        F.count("actual").alias("n_actuals"),
        F.expr("percentile_approx(abs(forecast - actual), 0.5) AS model_median_error"),
        F.expr(
            "percentile_approx(abs(baseline - actual), 0.5) AS baseline_median_error"
        ),
    )
    metrics = Table(spark, f"{target}/forecast_errors").replace(errors).read().first()
    logger.info("Held-out errors for %d: %s", year, metrics.asDict())
    return saved_forecasts


def hodrick_prescott(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the trend of each column of a quarters-by-series matrix; NaN marks a missing quarter.

    The trend solves ``(W + smoothing * D'D) trend = W values``, where ``W`` marks observed points
    and ``D`` is the second-difference operator. The system is pentadiagonal, so Gaussian
    elimination takes linear time.
    """
    n_quarters = len(values)
    observed = ~np.isnan(values)
    in_span = (
        np.maximum.accumulate(observed) & np.maximum.accumulate(observed[::-1])[::-1]
    )
    penalty = smoothing * (in_span[:-2] & in_span[2:])

    # Quarters outside a series' span are decoupled. Two padding rows avoid bounds checks.
    diagonal, band1, band2, trend = np.zeros((4, n_quarters + 2, values.shape[1]))
    diagonal[:n_quarters] = observed | ~in_span
    trend[:n_quarters] = np.where(observed, values, 0)
    for band, weights in ((diagonal, (1, 4, 1)), (band1, (-2, -2)), (band2, (1,))):
        for offset, weight in enumerate(weights):
            band[offset : offset + n_quarters - 2] += weight * penalty

    for t in range(n_quarters):
        factor1 = band1[t] / diagonal[t]
        factor2 = band2[t] / diagonal[t]
        diagonal[t + 1] -= factor1 * band1[t]
        band1[t + 1] -= factor1 * band2[t]
        diagonal[t + 2] -= factor2 * band2[t]
        trend[t + 1] -= factor1 * trend[t]
        trend[t + 2] -= factor2 * trend[t]
    for t in reversed(range(n_quarters)):
        trend[t] = (
            trend[t] - band1[t] * trend[t + 1] - band2[t] * trend[t + 2]
        ) / diagonal[t]
    return trend[:n_quarters]


def forecast_year(history: np.ndarray) -> np.ndarray:
    """Forecast the next four quarters for each column of a quarters-by-series matrix.

    ``history`` must cover whole years, with NaN for missing quarters. Starting from the last valid
    value, the forecast adds the mean first difference for each quarter of the year, plus the last
    residual decayed by the series' estimated AR(1) coefficient.
    """
    values = np.ma.masked_invalid(history)
    recent_median = np.abs(np.ma.median(values[-RECENT_QUARTERS:], axis=0))
    is_decimal_error = (np.abs(values) > recent_median * SLIP_FACTOR) | (
        np.abs(values) < recent_median / SLIP_FACTOR
    )
    is_decimal_error[:-RECENT_QUARTERS] = False
    values = np.ma.masked_where(is_decimal_error, values)

    diffs = np.ma.diff(values, axis=0, prepend=np.ma.masked_all((1, values.shape[1])))
    abs_diffs = np.abs(diffs)
    diffs = np.ma.masked_where(
        abs_diffs > OUTLIER_STEP_FACTOR * np.ma.median(abs_diffs, axis=0), diffs
    )
    seasonal_means = diffs.reshape(-1, 4, diffs.shape[1]).mean(axis=0).filled(0)
    expected_diffs = np.tile(seasonal_means, (len(diffs) // 4, 1))
    residuals = (diffs - expected_diffs).filled(0)
    ar_coef = np.ma.divide(
        (residuals[1:] * residuals[:-1]).sum(axis=0), (residuals**2).sum(axis=0)
    )
    decay = ar_coef.filled(0).clip(0, 0.9) ** np.arange(1, 5)[:, None]

    # Project each value to the last quarter by the expected differences; use the latest valid one.
    projected = values + (expected_diffs.sum(axis=0) - expected_diffs.cumsum(axis=0))
    last_valid_index = len(values) - 1 - np.ma.getmaskarray(values)[::-1].argmin(axis=0)
    level = projected.filled(np.nan)[last_valid_index, np.arange(values.shape[1])]
    forecast = level + (seasonal_means + residuals[-1] * decay).cumsum(axis=0)
    return np.where(np.isfinite(forecast), forecast, np.nan_to_num(history[-4:]))


def _to_padded_matrix(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Stack variable-length arrays as the columns of a matrix, padded with NaN."""
    arrays = list(arrays)
    matrix = np.full((max(map(len, arrays)), len(arrays)), np.nan)
    for column, values in enumerate(arrays):
        matrix[: len(values), column] = values
    return matrix
