"""Shared classifier utilities: bounded training samples and calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STRATA = 256
HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame, limit: int, keys: list[str], stratum: Column | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows per ``stratum``, taking those with the lowest hash of ``keys``.

    The sample is a plain filter, so it is deterministic and independent of partitioning. Rows with
    a null stratum are dropped. Raises ``ValueError`` if there are more than ``MAX_STRATA`` strata.
    """
    stratum = F.lit("all") if stratum is None else stratum
    key_hash = F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(HASH_RANGE))
    hashes_df = df.select(stratum.alias("stratum"), key_hash.alias("draw")).dropna()
    sizes = hashes_df.groupBy("stratum").count().take(MAX_STRATA + 1)
    if len(sizes) > MAX_STRATA:
        raise ValueError(f"A sample may have at most {MAX_STRATA} strata.")

    def get_cutoff(stratum_col: Column, values: dict[str, int], default: int) -> Column:
        cases = [F.when(stratum_col == key, value) for key, value in values.items()]
        return F.coalesce(*cases, F.lit(default))

    # Collect about 2 * limit distinct hashes per stratum to find the first that exceeds the limit.
    cutoffs = {
        name: HASH_RANGE * min(2 * limit + 200, n) // n
        for name, n in sizes
        if n > limit
    }
    if cutoffs:
        candidates_df = hashes_df.where(
            F.col("draw") < get_cutoff(F.col("stratum"), cutoffs, 0)
        )
        hash_counts = (
            candidates_df.groupBy("stratum", "draw")
            .count()
            .toArrow()
            .sort_by("draw")
            .to_pandas()
        )
        over_limit = hash_counts[
            hash_counts.groupby("stratum")["count"].cumsum() > limit
        ]
        cutoffs |= over_limit.groupby("stratum")["draw"].min().to_dict()
    return df.where(
        stratum.isNotNull() & (key_hash < get_cutoff(stratum, cutoffs, HASH_RANGE))
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def calibrate(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit weights mapping ``features`` (margin column first) to log-odds (Platt, 1999).

    A weak prior of 1 for the margin's weight and 0 for the rest ensures a solution for any data.
    """
    prior = np.eye(features.shape[1])[0]

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        penalty = (weights - prior) @ (weights - prior) / 2
        return np.logaddexp(0, np.where(is_positive, -margins, margins)).sum() + penalty

    weights = prior
    for _ in range(30):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - is_positive) + weights - prior
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights - step / 4**exponent for exponent in range(8)), key=loss)
    return weights
