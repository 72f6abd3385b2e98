"""Data skew detection: find hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it exceeds this fraction of all rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001


def has_hot_key(df: DataFrame, keys: Sequence[str], few_rows: int = 1) -> Column:
    """Return a non-null predicate that is true for rows with a hot key.

    Keys with at most ``few_rows`` rows are never hot. Hot keys are detected with a frequent-items
    sketch, which takes one pass over the key columns and no shuffle.
    """
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    top_k_expr = f"approx_top_k({hash_expr}, {round(1 / HOT_KEY_FRACTION)})"
    n_rows, frequent_items = df.selectExpr("count(*)", top_k_expr).first()
    hot_hashes = [
        key
        for key, count in frequent_items
        if count > max(n_rows * HOT_KEY_FRACTION, few_rows)
    ]
    # Build the IN list as SQL text so it takes one call to Spark instead of one per key.
    in_list = ", ".join(f"{key}L" for key in hot_hashes)
    return F.expr(f"{hash_expr} IN ({in_list})") if hot_hashes else F.lit(False)
