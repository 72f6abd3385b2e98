"""Grouped aggregations. Each uses map-side partial aggregation before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.functions.numerals import SUM_DECIMALS

NUM_SALTS = 1024


def mean_stddev(
    df: DataFrame, value_col: Column | str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values``, ``mean_value`` and the sample ``stddev_value`` per group.

    Nulls are ignored, and the standard deviation of a single value is null. Without keys, the
    result has exactly one row.
    """
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("n_values"),
        F.avg(value_col).alias("mean_value"),
        F.stddev_samp(value_col).alias("stddev_value"),
    )


def sum_by_period(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's rounded sum as ``output_col``, with ``n_rows`` and ``n_values``."""
    return df.groupBy(*keys).agg(
        F.round(F.sum(value_col), SUM_DECIMALS).alias(output_col),
        F.count("*").alias("n_rows"),
        F.count(value_col).alias("n_values"),
    )


def argmax_by_group(
    df: DataFrame, keys: Sequence[str], value_col: str, label_col: str
) -> DataFrame:
    """Return each group's maximum ``value_col`` and the corresponding ``label_col``.

    NaN sorts above all numbers and null sorts below them. Ties go to the greatest label.
    """
    max_df = df.groupBy(*keys).agg(F.max(F.struct(value_col, label_col)).alias("_best"))
    return max_df.select(*keys, f"_best.{label_col}", f"_best.{value_col}")


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_fn: Callable[[Column | str], Column],
    value_col: Column | str,
    salt_by: str,
) -> DataFrame:
    """Add the group's sum, minimum or maximum of ``value_col`` to each row, salting to avoid skew.

    A window over the keys would send a whole group to one task. Instead, rows are salted by the
    hash of ``salt_by``, the window runs only over the partial aggregates, and the result is joined
    back on key and salt. Keys must not be null.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        agg_fn(value_col).alias(output_col)
    )
    totals_df = partial_df.withColumn(
        output_col, agg_fn(output_col).over(Window.partitionBy(*keys))
    )
    return salted_df.join(totals_df, [*keys, "_salt"]).select(*df.columns, output_col)
