"""Approximate nearest neighbour search over unit vectors by dot product, without a cross join.

The index is a tree of cells. Every vector is assigned to the cell of a nearby sampled centre, those
centres are assigned to the cells of a smaller sample, and so on up to a few roots. The depth is
chosen to bound the mean cell size, so the cost of a probe is independent of the number of vectors.
A search starts at the roots and descends through the nearest centres.

The number of probes needed depends on the data, so it is calibrated: an exact search on a small
query sample provides the ground truth, and enough cells are probed to reach the target recall.
Only that sample, its neighbours and the roots are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.operators.ranking import top_per_group
from statmill.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
)

TRIAL_QUERIES = 256
# Upper bound on the number of roots and on the mean cell size at each level.
CELL_ROWS = 1024
# Number of centres probed per level when assigning a vector to a cell.
ASSIGNMENT_PROBES = 4
# Oversized cells are split so that a task holds at most about this many members or queries.
BLOCK_ROWS = 50_000
# Maximum number of similarity matrix entries that a task holds in memory at once.
MATRIX_ENTRIES = 4_000_000
# Vectors whose coordinates are this close have a dot product of 1 within double precision.
ROUNDING_ERROR = 1e-8
# Floating-point tolerance for the same dot product summed in different orders.
PRODUCT_ERROR = 1e-14

MATCH_SCHEMA = "id string, neighbour string, similarity double"


@dataclass(frozen=True)
class _IndexLevel:
    """One index level. The ``cell`` column of ``members`` references an id in ``centres``."""

    centres: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class _IndexTree:
    """The members of each level are the centres of the next. The first centres are the roots."""

    roots: pd.DataFrame
    block_rows: int
    levels: tuple[_IndexLevel, ...] = ()

    def descend(self, queries: DataFrame, probes: Sequence[int]) -> DataFrame:
        """Return one row per query and candidate ``cell``, probing ``probes`` centres per level."""
        routed_queries = _explode_by_cell(
            _with_nearest_roots(queries, self.roots, probes[0])
        )
        for level, n_probes in zip(self.levels, probes[1:]):
            nearest = _search_cells(
                level.members, routed_queries, n_probes, self.block_rows, with_self=True
            )
            cells = nearest.groupBy("id").agg(
                F.collect_list("neighbour").alias("cells")
            )
            routed_queries = _explode_by_cell(queries.join(cells, "id"))
        return routed_queries


def nearest_neighbours(
    vectors: DataFrame,
    count: int,
    *,
    recall: float = 0.95,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each ``id`` and ``vector``.

    Returns ``id``, ``place``, ``neighbour`` and ``similarity``. Similarities are exact, and about
    ``recall`` of the true neighbours are found. Duplicate vectors tie as neighbours, so only
    ``count + 1`` of them are indexed, which avoids comparing all pairs of duplicates.
    """
    vectors, n_vectors = materialize_with_metric(
        vectors.select("id", "vector"), F.count("*")
    )
    if n_vectors < 2:
        return vectors.limit(0).selectExpr(
            "id", "1 AS place", "id AS neighbour", "0D AS similarity"
        )

    members, n_members = materialize_with_metric(
        _limit_duplicate_vectors(vectors, count + 1), F.count("*")
    )
    tree, ground_truth = run_concurrently(
        vectors.sparkSession,
        lambda: _build_tree(members, n_members, cell_rows, block_rows),
        lambda: _find_exact_neighbours(
            members, _sample(vectors, n_vectors, TRIAL_QUERIES, "trials"), count
        ),
    )
    # Every cell holds at least its centre, so count + 1 cells always hold enough other vectors.
    probes = [
        max(count + 1, n_probes)
        for n_probes in _estimate_probes(tree, ground_truth, recall)
    ]
    routed_queries = tree.descend(vectors, probes)
    matches = _search_cells(
        tree.levels[-1].members, routed_queries, count, block_rows, with_self=False
    )
    return matches.select("id", "place", "neighbour", "similarity")


def cells_per_level(n_members: int, cell_rows: int = CELL_ROWS) -> list[int]:
    """Return cell counts, roots first, for the shallowest uniform tree with fan-out <= ``cell_rows``."""
    if cell_rows < 2:
        raise ValueError("A cell must have room for two vectors.")
    depth = 2
    while cell_rows**depth < n_members:
        depth += 1
    return [round(n_members ** (level / depth)) for level in range(1, depth)]


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` of each vector, ignoring rounding error."""
    rounded = F.transform("vector", lambda x: F.floor(x / ROUNDING_ERROR + 0.5))
    limited = top_per_group(
        vectors.withColumn("rounded", rounded), ["rounded"], ["id"], max_copies
    )
    return limited.select("id", "vector")


def _uniform_hash(seed: str) -> Column:
    """Hash the id and ``seed`` to a deterministic, uniformly distributed value in [0, 1]."""
    return F.abs(F.xxhash64("id", F.lit(seed)) / 2.0**63)


def _sample(vectors: DataFrame, n_vectors: int, size: int, seed: str) -> pd.DataFrame:
    """Collect a deterministic sample of the ``size`` vectors with the lowest hash (``draw``)."""
    hashed = vectors.withColumn("draw", _uniform_hash(seed))
    candidates = hashed.where(F.col("draw") <= (2 * size + 50) / n_vectors)
    return pd.DataFrame(candidates.orderBy("draw").take(size), columns=hashed.columns)


def _build_tree(
    members: DataFrame, n_members: int, cell_rows: int, block_rows: int
) -> _IndexTree:
    """Build the index top-down, assigning each level's cells by searching the levels above it."""
    n_roots, *sizes = cells_per_level(n_members, cell_rows)
    tree = _IndexTree(_sample(members, n_members, n_roots, "centres"), block_rows)
    sample_hash = _uniform_hash("centres")
    fraction = float(tree.roots["draw"].max())
    for size in (*sizes, n_members):
        is_centre = sample_hash <= fraction
        fraction = max(fraction, size / n_members)
        probes = [ASSIGNMENT_PROBES] * len(tree.levels) + [1]
        assigned = tree.descend(members.where(sample_hash <= fraction), probes)
        cell = F.when(is_centre, F.col("id")).otherwise(F.col("cell"))
        level = _IndexLevel(members.where(is_centre), assigned.withColumn("cell", cell))
        tree = replace(tree, levels=(*tree.levels, level))
    return tree


def _batched_dot_products(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and its dot products with all targets."""
    batch_size = max(1, MATRIX_ENTRIES // len(targets))
    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, queries[rows] @ targets.T


def _best_matches(
    queries: pd.DataFrame, members: pd.DataFrame, count: int, with_self: bool
) -> pd.DataFrame:
    """Return the ``count`` most similar members per query, in query order but otherwise unsorted."""
    count = min(count, len(members))
    self_indexes = pd.Index(members["id"]).get_indexer(queries["id"])
    indexes, similarities = [], []
    for rows, products in _batched_dot_products(
        np.stack(queries["vector"]), np.stack(members["vector"])
    ):
        if not with_self:
            self_match_rows = np.flatnonzero(self_indexes[rows] >= 0)
            products[self_match_rows, self_indexes[rows][self_match_rows]] = -np.inf
        top_indexes = np.argpartition(products, -count, axis=1)[:, -count:].copy()
        indexes.append(top_indexes.ravel())
        similarities.append(np.take_along_axis(products, top_indexes, axis=1).ravel())
    matches = pd.DataFrame(
        {
            "id": np.repeat(queries["id"].to_numpy(), count),
            "neighbour": members["id"].to_numpy()[np.concatenate(indexes)],
            "similarity": np.concatenate(similarities),
        }
    )
    return matches[matches["similarity"] > -np.inf]


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_per_group(matches, ["id"], [F.desc("similarity"), "neighbour"], count)


def _find_exact_neighbours(
    members: DataFrame, queries: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Pair each query's ``vector`` with every true nearest ``neighbour``, found by brute force."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _best_matches(queries, batch, count, with_self=False) for batch in batches
        )

    nearest = _rank_matches(
        members.mapInPandas(search_partition, MATCH_SCHEMA), count
    ).select("id", "neighbour")
    return pd.DataFrame(nearest.collect(), columns=nearest.columns).merge(
        queries, on="id"
    )


def _estimate_probes(
    tree: _IndexTree, ground_truth: pd.DataFrame, recall: float
) -> list[int]:
    """Estimate the number of probes needed at each level to reach the target ``recall``.

    A neighbour is found if all its ancestor centres are probed. The allowed miss rate is split
    evenly across the levels.
    """

    def lookup_values(df: DataFrame, ids: list[str], column: str) -> list:
        values_by_id = dict(
            df.where(F.col("id").isin(set(ids))).select("id", column).collect()
        )
        return [values_by_id[vector_id] for vector_id in ids]

    queries = np.stack(ground_truth["vector"])
    node_ids = ground_truth["neighbour"].tolist()
    probes = []
    level_recall = 1 - (1 - recall) / len(tree.levels)
    for level in reversed(tree.levels):
        node_ids = lookup_values(level.members, node_ids, "cell")
        similarities = np.sum(
            queries * lookup_values(level.centres, node_ids, "vector"), axis=1
        )
        ranks = _rank_by_similarity(
            level.centres, queries, similarities - PRODUCT_ERROR
        )
        probes.insert(0, int(np.quantile(ranks, level_recall, method="higher")))
    return probes


def _rank_by_similarity(
    centres: DataFrame, queries: np.ndarray, thresholds: np.ndarray
) -> list[int]:
    """Count the centres at or above each query's similarity threshold. The result is unordered."""

    def count_centres(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(queries), np.int64)
        for batch in batches:
            for rows, products in _batched_dot_products(
                queries, np.stack(batch["vector"])
            ):
                counts[rows] += np.sum(products >= thresholds[rows, None], axis=1)
        yield pd.DataFrame({"query": range(len(queries)), "centres": counts})

    partial_counts = centres.mapInPandas(count_centres, "query bigint, centres bigint")
    return [
        total for _, total in partial_counts.groupBy("query").sum("centres").collect()
    ]


def _with_nearest_roots(
    vectors: DataFrame, roots: pd.DataFrame, count: int
) -> DataFrame:
    """Add the ids of each vector's ``count`` nearest roots as ``cells``."""

    @F.pandas_udf("array<string>")
    def nearest_roots(queries: pd.DataFrame) -> pd.Series:
        nearest = _best_matches(queries, roots, count, with_self=True)["neighbour"]
        return pd.Series(list(nearest.to_numpy().reshape(len(queries), -1)))

    return vectors.withColumn("cells", nearest_roots(F.struct("id", "vector")))


def _explode_by_cell(routed_vectors: DataFrame) -> DataFrame:
    """Explode ``cells`` to one row per cell, materializing first so each vector is written once."""
    return materialize(routed_vectors).select(
        "id", "vector", F.explode("cells").alias("cell")
    )


def _search_cells(
    members: DataFrame, queries: DataFrame, count: int, block_rows: int, with_self: bool
) -> DataFrame:
    """Return the top ``count`` matches for each query among the members of its cells.

    An oversized cell's members are split into blocks and its queries into shards, and each task
    processes one (block, shard) pair.
    """

    def count_splits(df: DataFrame, split_col: str) -> DataFrame:
        counts = df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias(f"n_{split_col}")
        )
        return counts.where(F.col(f"n_{split_col}") > 1)

    oversized_cells = count_splits(members, "block").join(
        count_splits(queries, "shard"), "cell", "full"
    )
    split_counts = broadcast_if_small(materialize(oversized_cells))

    def group_by_task(df: DataFrame, split_col: str, replica_col: str):
        split_id = F.pmod(F.xxhash64("id"), F.col(f"n_{split_col}"))
        replica_ids = F.explode(F.expr(f"sequence(0, n_{replica_col} - 1)"))
        with_splits = df.join(split_counts, "cell", "left").fillna(
            {"n_block": 1, "n_shard": 1}
        )
        tasks = with_splits.select(
            "id",
            "vector",
            "cell",
            split_id.alias(split_col),
            replica_ids.alias(replica_col),
        )
        return tasks.groupBy("cell", "block", "shard")

    def search_block(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if block.empty or shard.empty:
            return pd.DataFrame()
        return _best_matches(shard, block, count, with_self)

    tasks = group_by_task(members, "block", "shard").cogroup(
        group_by_task(queries, "shard", "block")
    )
    return _rank_matches(tasks.applyInPandas(search_block, MATCH_SCHEMA), count)
