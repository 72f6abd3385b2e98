"""Joins between large tables and lookup tables.

A join side is only broadcast after a size check, either against Spark's own threshold or by
measuring it first. Larger sides use a shuffle join, with hot keys salted here or split by adaptive
query execution (AQE).
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.operators.sequences import with_previous
from statmill.operators.skew import has_hot_key
from statmill.storage.scratch import broadcast_or_materialize, is_small, materialize
from statmill.storage.sieve import split_by_bloom_filter

# Maximum number of keys pushed down to the Parquet reader as equality predicates.
MAX_PUSHDOWN_KEYS = 64
NUM_SALTS = 256


def enrich_by_key(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``facts`` to ``lookup``, appending the lookup's non-key columns.

    Unmatched facts get nulls, and a fact with multiple matches produces one row per match.
    """
    lookup_cols = [column for column in lookup.columns if column not in join_keys]
    return facts.join(lookup, list(join_keys), "left").select(
        *facts.columns, *lookup_cols
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``df`` to ``keys_df``, broadcasting the keys if they are small enough.

    The range of the first key column is pushed down to the Parquet reader, as are its values if
    there are few. This skips most of a table sorted by that column. Key sets too large to broadcast
    are first applied as a Bloom filter, so few non-matching rows are shuffled.
    """
    keys_df, leading_key = keys_df.distinct(), F.col(keys_df.columns[0])
    can_broadcast, n_keys, min_key, max_key = keys_df.agg(
        is_small(keys_df), F.count("*"), F.min(leading_key), F.max(leading_key)
    ).first()
    df = df.filter(leading_key.between(F.lit(min_key), F.lit(max_key)))
    if n_keys <= MAX_PUSHDOWN_KEYS and min_key != max_key:
        df = df.filter(
            reduce(or_, (leading_key == key[0] for key in keys_df.collect()))
        )
    if can_broadcast:
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    keys_df = materialize(keys_df)
    candidates, _ = split_by_bloom_filter(df, keys_df, n_keys)
    return _salted_semi_join(materialize(candidates), keys_df)


def filter_tables_by_keys(
    tables: Sequence[DataFrame], keys_df: DataFrame
) -> list[DataFrame]:
    """Apply ``filter_by_keys`` to several tables, computing the key statistics only once.

    Columns that share a name must have the same type in all tables.
    """
    tagged = (df.withColumn("_table", F.lit(index)) for index, df in enumerate(tables))
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    matched = filter_by_keys(unioned, keys_df)
    return [
        matched.filter(F.col("_table") == index).select(*df.columns)
        for index, df in enumerate(tables)
    ]


def _salted_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join with hot-key rows salted by row hash, replicating only the hot keys per salt."""
    # For a key with fewer rows than salts, the replicas would outnumber the rows being distributed.
    is_hot = has_hot_key(df, keys_df.columns, few_rows=NUM_SALTS)
    hash_cols = [
        name for name, dtype in df.dtypes if dtype != "binary" and "<" not in dtype
    ]
    row_salt = F.when(is_hot, F.pmod(F.hash(*hash_cols), F.lit(NUM_SALTS))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0))
    )
    salted_keys = broadcast_or_materialize(
        keys_df.withColumn("_salt", all_salts), small=False
    )
    salted_df = df.withColumn("_salt", row_salt)
    return salted_df.join(salted_keys, salted_keys.columns, "left_semi").drop("_salt")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    version_col: str,
) -> DataFrame:
    """Add to each fact the ``version_col`` value in effect for its key as of its ``time_col``.

    Both sides must contain ``time_col``. Timestamp ties resolve to the greatest version; a fact
    that predates its key's first version gets null. The distinct fact timestamps are unioned into
    the version timeline, which avoids joining each fact to every version of its key. ``facts`` is
    scanned twice.
    """
    fact_times = (
        facts.select(*join_keys, time_col)
        .dropna()
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    timeline = versions.select(
        *join_keys, time_col, version_col, F.lit(False).alias("_asked")
    ).unionByName(fact_times, allowMissingColumns=True)
    effective_versions = (
        with_previous(
            timeline,
            join_keys,
            [time_col, "_asked", version_col],
            {"_current": version_col},
        )
        .filter("_asked")
        .select(*join_keys, time_col, F.col("_current").alias(version_col))
    )
    return enrich_by_key(facts, effective_versions, [*join_keys, time_col])
