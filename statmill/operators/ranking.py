"""Top-N selection and deduplication per group.

Spark applies a small limit on ``row_number`` inside every task before the shuffle, so each task
shuffles at most that many rows per group, regardless of group size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.operators.skew import has_hot_key

# A preview task resets its counters when it tracks more groups than this, so it may emit extra rows.
MAX_COUNTED_GROUPS = 500_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows per group by ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending ``precedence`` order, nulls last."""
    order_by = [F.desc_nulls_last(column) for column in precedence]
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def partition_for_deduplication(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Range partition a table with mostly unique keys in preparation for ``latest_per_key``.

    Deduplicating before the shuffle would sort every input split to remove very few rows, so it is
    only done for hot keys. Neither the final deduplication nor a write in key order shuffles again.
    """
    is_hot = has_hot_key(df, keys)
    deduplicated_hot = latest_per_key(df.filter(is_hot), keys, precedence)
    return df.filter(~is_hot).unionByName(deduplicated_hot).repartitionByRange(*keys)


def preview(df: DataFrame, count: int = 5, keys: Sequence[str] = ()) -> DataFrame:
    """Return up to ``count`` arbitrary rows per group, or overall, numbered from 1 in ``row_no``."""
    limited = _limit_per_partition(df, keys, count) if keys else df.limit(count)
    return top_per_group(limited, keys, [F.lit(0)], count, "row_no")


def _limit_per_partition(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Keep the first ``count`` rows per group in each partition, in a single pass without sorting."""
    columns = df.columns
    max_groups = MAX_COUNTED_GROUPS
    # Arrow cannot group by nested columns, so serialize nested keys to JSON.
    flat_cols = [name for name, dtype in df.dtypes if "<" not in dtype]
    json_keys = {
        f"_{key}_text": F.to_json(F.struct(key)) for key in keys if key not in flat_cols
    }
    group_cols = [*(key for key in keys if key in flat_cols), *json_keys]

    def limit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_key = {}
        for batch in batches:
            if len(counts_by_key) > max_groups:
                counts_by_key.clear()
            indexed = pa.table(batch.select(group_cols)).append_column(
                "_at", [np.arange(len(batch))]
            )
            groups = indexed.group_by(group_cols, use_threads=False).aggregate(
                [("_at", "list")]
            )
            row_indexes = groups["_at_list"]
            selected_indexes = []
            for index, key in enumerate(
                zip(*(groups[name].to_pylist() for name in group_cols))
            ):
                if (n_emitted := counts_by_key.get(key, 0)) < count:
                    new_indexes = (
                        row_indexes[index].values[: count - n_emitted].to_pylist()
                    )
                    counts_by_key[key] = n_emitted + len(new_indexes)
                    selected_indexes += new_indexes
            if selected_indexes:
                yield batch.select(columns).take(sorted(selected_indexes))

    return df.withColumns(json_keys).mapInArrow(limit_groups, df.schema)
