"""Skew-tolerant window operators over the time-ordered rows of each key.

A window partitioned by key sorts a hot key in a single task. These operators range partition the
rows by key and time into *spans* of roughly equal size, and process the spans in parallel. A large
key covers many spans, even if all its rows share one timestamp, and only one or two rows per span
are regrouped to propagate results across span boundaries. ``spans`` defaults to the number of
shuffle partitions.

``order_by`` lists the columns that uniquely order a key's rows. The first is a ``timestamp_ntz``.
Neither it nor the keys may be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from statmill.operators.ranking import latest_per_key
from statmill.operators.skew import has_hot_key
from statmill.storage.scratch import materialize


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
    spans: int | None = None,
) -> DataFrame:
    """Add a column's last non-null value from the preceding rows of the same key.

    ``columns`` maps each output column to its source column.
    """

    def previous_non_null(window: WindowSpec, source_col: str) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(source_col, ignorenulls=True).over(preceding)

    source_cols = list(columns.values())
    partitioned = materialize(_with_span(df, [*keys, *order_by], spans))
    last_values = partitioned.groupBy(*keys, "_span").agg(
        *(
            F.max_by(
                source_col, F.when(F.isnotnull(source_col), F.struct(*order_by))
            ).alias(source_col)
            for source_col in source_cols
        )
    )
    across_spans = Window.partitionBy(*keys).orderBy("_span")
    seed_rows = last_values.withColumns(
        {
            source_col: previous_non_null(across_spans, source_col)
            for source_col in source_cols
        }
    )
    # A seed row has a null timestamp, so it sorts before the data rows of its span.
    within_span = Window.partitionBy(*keys, "_span").orderBy(*order_by)
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: previous_non_null(within_span, source_col)
                for name, source_col in columns.items()
            }
        )
        .filter(F.isnotnull(order_by[0]))
        .drop("_span")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    sums: Sequence[str] = (),
    spans: int | None = None,
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with equal ``value`` into one row.

    The comparison is null-safe, and a value that reappears later starts a new run. Returns each
    run's first row, with the ``sums`` columns summed over the run, a 1-based ``run`` number, and
    ``valid_to``, the start time of the next run. If ``precedence`` is given, rows may tie on
    ``order_by`` and are deduplicated, keeping the row with the highest precedence.

    Only hot keys are split into spans and merged afterwards. All other rows are shuffled once.
    """

    def deduplicate(subset: DataFrame) -> DataFrame:
        return (
            latest_per_key(subset, [*keys, *order_by], precedence)
            if precedence
            else subset
        )

    is_hot = has_hot_key(df, keys)
    non_hot_df = df.filter(~is_hot).repartitionByRange(*keys)
    runs = _collapse_runs_in_group(deduplicate(non_hot_df), keys, order_by, value, sums)
    hot_df = _with_span(deduplicate(df.filter(is_hot)), [*keys, *order_by], spans)
    partial_runs = materialize(
        _collapse_runs_in_group(hot_df, [*keys, "_span"], order_by, value, sums)
    )
    hot_runs = _merge_partial_runs(partial_runs, keys, order_by, value, sums)
    return runs.unionByName(hot_runs).select(*df.columns, "run", "valid_to")


def _with_span(df: DataFrame, columns: Sequence[str], spans: int | None) -> DataFrame:
    """Add the range partition id as ``_span``. Bounds are sampled, so evaluate the result only once."""
    partition_args = [spans, *columns] if spans else columns
    return df.repartitionByRange(*partition_args).withColumn(
        "_span", F.spark_partition_id()
    )


def _equals_previous(value: str, window: WindowSpec) -> Column:
    return (F.row_number().over(window) > 1) & F.lag(value).over(window).eqNullSafe(
        F.col(value)
    )


def _collapse_runs_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value: str,
    sums: Sequence[str],
) -> DataFrame:
    """Collapse runs with a single sort. Each group must be small enough for one task."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A run's sum is the suffix sum at its first row minus the suffix sum at the next run's first row.
    suffix_sums = {
        name: F.sum(name).over(full_window)
        - F.sum(name).over(running_window)
        + F.col(name)
        for name in sums
    }
    run_sums = {
        name: F.col(name) - F.lead(name, default=0).over(window) for name in sums
    }
    run_metadata = {
        "run": F.row_number().over(window),
        "valid_to": F.lead(order_by[0]).over(window),
    }
    return (
        df.withColumns({"_repeats": _equals_previous(value, window), **suffix_sums})
        .filter("NOT _repeats")
        .drop("_repeats")
        .withColumns(run_sums | run_metadata)
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    sums: Sequence[str],
) -> DataFrame:
    """Merge the runs that cross span boundaries, and renumber all runs consecutively per key."""
    is_boundary = F.expr("run = 1 OR valid_to IS NULL")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    run_increment = (
        F.when(F.col("run") > 1, F.col("run") - 1)
        .when(_equals_previous(value, window), 0)
        .otherwise(1)
    )
    valid_to = F.coalesce("valid_to", F.lead(order_by[0]).over(window))
    boundary_runs = (
        partial_runs.filter(is_boundary)
        .withColumns({"_opened": run_increment, "valid_to": valid_to})
        .withColumn("_number", F.sum("_opened").over(window).cast("int"))
    )

    sort_key = F.struct(*order_by)
    first_row = F.struct(
        *partial_runs.drop(*keys, *sums, "_span", "run", "valid_to").columns
    )
    merged_runs = (
        boundary_runs.groupBy(*keys, "_number")
        .agg(
            F.min_by(first_row, sort_key).alias("_first"),
            F.max_by("valid_to", sort_key).alias("valid_to"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .select(*keys, "_first.*", *sums, F.col("_number").alias("run"), "valid_to")
    )
    span_starts = boundary_runs.filter("run = 1").select(*keys, "_span", "_number")
    interior_runs = (
        partial_runs.filter(~is_boundary)
        .join(span_starts, [*keys, "_span"])
        .withColumn("run", F.expr("_number + run - 1"))
        .drop("_span", "_number")
    )
    return merged_runs.unionByName(interior_runs)
