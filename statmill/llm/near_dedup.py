"""Near-duplicate document clustering.

Texts with identical shingle sets are merged first. The rest are sketched and bucketed, and every
pair in a bucket ends up either in the same connected component or verified as dissimilar on the
full sets. This takes far fewer comparisons than checking all pairs:

1. Each bucket's members are compared with one of them, its pivot. This resolves most buckets.
2. Where several components remain, members with too many unique shingles to match are pruned.
3. Then, in each pass, some members are *leaders*: they are compared with all the others and
   removed. Members outside the bucket's main component are chosen first, and more in each pass.

Comparisons run in *tiles*, a block of leaders against a block of members, so task memory is
bounded regardless of bucket size, and a tile returns only the edges that merge two components.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.batches import split_batches, configure_arrow_batch_size, text_bytes
from statmill.llm.joins import join_lookup, text_id, exclude_documents
from statmill.llm.sketches import SimilarityConfig, sketch_texts
from statmill.operators.graphs import connected_components
from statmill.storage.scratch import materialize

# Approximate block size in shingles, and the overhead added for each text in a block.
BLOCK_WEIGHT, TEXT_WEIGHT = 100_000, 200
# Leader blocks allowed per bucket in the first pass, and also the growth factor per pass.
LEADER_BLOCKS = 8
TILES_PER_SALT = 64


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component, and that document is kept.
    A null text, or one without words, matches nothing. Rows that share a ``doc_id`` are one
    document, represented by the text with the largest shingle set. Rows with a null ``doc_id``
    cannot be identified and are excluded. Empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_id(), "text").dropna(
        subset="doc_id"
    )
    sketches = _with_canonical_ids(_sketch_documents(texts, similarity))
    members = materialize(_find_candidate_buckets(sketches.filter("doc_id = original")))
    candidates = join_lookup(
        texts, members.select("doc_id", "text_id").distinct(), ["doc_id", "text_id"]
    )
    candidates = materialize(
        candidates.select("doc_id", "text").dropDuplicates(["doc_id"])
    )
    labels = _find_components(members.drop("text_id"), candidates, similarity)

    component = F.coalesce("component", "original")
    return join_lookup(
        sketches,
        labels.withColumnRenamed("node", "original"),
        ["original"],
        "left",
        spread="doc_id",
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``docs`` without the documents that ``find_near_duplicates`` marks as not kept."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _sketch_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    largest_set = F.max(F.struct("n_shingles", "text_id", "digest", "buckets")).alias(
        "set"
    )
    sketches = sketch_texts(texts, similarity)
    return materialize(
        sketches.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add the minimum id (``original``) and document count (``copies``) of each shingle set."""
    duplicates = (
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_lookup(
        sketches, duplicates, ["digest"], "left", spread="doc_id"
    ).withColumns(
        {
            "original": F.coalesce("original", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def _find_candidate_buckets(canonical_docs: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets. The pivot is the most duplicated, a likely hub."""
    members = canonical_docs.withColumn("bucket", F.explode("buckets"))
    pivot = F.max_by("doc_id", F.col("copies") + _uniform_hash("doc_id")).alias("pivot")
    buckets = (
        members.groupBy("bucket")
        .agg(pivot, F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = members.select("bucket", "doc_id", "text_id", "n_shingles")
    return join_lookup(members, buckets.drop("size"), ["bucket"], spread="doc_id")


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Label each matched ``node`` with its connected ``component``."""
    labels = connected_components(
        _confirm(_build_pivot_tiles(members), texts, similarity)
    )
    members = _find_unresolved_members(members.filter("doc_id <> pivot"), labels)
    if not members.isEmpty():
        members = _find_unresolved_members(
            _prune_by_overlap(members, texts, similarity), labels
        )

    leader_budget = LEADER_BLOCKS * BLOCK_WEIGHT
    while not members.isEmpty():
        # If outside members exceed the budget, add a block of main-component leaders to merge them.
        is_outside = F.expr("component <> main")
        over_budget = F.col("outside_weight") > leader_budget
        sample_key = _uniform_hash("doc_id", "bucket", F.lit(leader_budget))
        is_leader = F.when(
            is_outside, sample_key * F.col("outside_weight") < leader_budget
        ).otherwise(over_budget & (sample_key * F.col("weight") < BLOCK_WEIGHT))
        leader_weight = F.least("outside_weight", F.lit(leader_budget))
        tiles = _build_tiles(
            members, F.col("bucket"), is_leader, leader_weight, follows=F.lit(True)
        )
        edges = _confirm(tiles, texts, similarity)
        if not edges.isEmpty():
            labels = connected_components(edges.union(labels))
        members = members.filter(over_budget & ~is_leader)
        if not members.isEmpty():
            members = _find_unresolved_members(members, labels)
        leader_budget *= LEADER_BLOCKS
    return labels


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each pivot with its buckets' members, deduplicated across buckets."""
    pairs = materialize(members.select("pivot", "doc_id", "n_shingles").distinct())
    weights = pairs.groupBy("pivot").agg(F.sum(_document_weight()).alias("weight"))
    large_groups = weights.filter(F.col("weight") > BLOCK_WEIGHT)
    pairs = join_lookup(pairs, large_groups, ["pivot"], "left", spread="doc_id").fillna(
        {"weight": 1}
    )
    is_leader = F.expr("doc_id = pivot")
    pairs = pairs.withColumn("component", F.col("doc_id"))
    return _build_tiles(pairs, F.col("pivot"), is_leader, F.lit(1), follows=~is_leader)


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with bucket statistics."""
    members = join_lookup(
        members.select("bucket", "doc_id", "n_shingles"),
        labels.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
        "left",
    ).withColumn("component", F.coalesce("component", "doc_id"))
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(
            F.sum(_document_weight()).alias("share"),
            F.min("n_shingles").alias("smallest"),
        )
        .groupBy("bucket")
        .agg(
            F.max_by("component", "share").alias("main"),
            F.sum("share").alias("weight"),
            (F.sum("share") - F.max("share")).alias("outside_weight"),
            F.min("smallest").alias("smallest"),
        )
        .filter("outside_weight > 0")
    )
    return materialize(join_lookup(members, bucket_stats, ["bucket"], spread="doc_id"))


def _prune_by_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity in their bucket is below the threshold.

    Shingles unique to one text cannot be in any intersection. This avoids an all-pairs comparison
    of texts that only have a passage or a template in common.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                similarity.shingle_hashes(text) for text in text_bytes(batch)
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            shingles, first_indices, doc_counts = np.unique(
                np.concatenate(shingle_sets).view(np.int64),
                return_index=True,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "doc_id": doc_ids[first_indices],
                    "holders": doc_counts,
                }
            )

    unique_counts = (
        join_lookup(texts, members.select("doc_id").distinct(), ["doc_id"])
        .mapInArrow(count_shingles, "shingle bigint, doc_id bigint, holders bigint")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("n_shingles")
    max_overlap = size - F.coalesce("private", F.lit(0))
    min_union = F.greatest(size, size + F.col("smallest") - max_overlap)
    return join_lookup(members, unique_counts, ["doc_id"], "left").filter(
        100 * max_overlap >= similarity.percent * min_union
    )


def _build_tiles(
    members: DataFrame,
    group: Column,
    is_leader: Column,
    leader_weight: Column,
    follows: Column,
) -> DataFrame:
    """Partition each group into a grid so that every leader-follower pair shares one tile."""
    n_rows = F.ceil(leader_weight / BLOCK_WEIGHT)
    n_columns = F.ceil(F.col("weight") / BLOCK_WEIGHT)

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", group), n_blocks)

    def explode_blocks(n_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), n_blocks - 1))

    def assign_tiles(
        condition: Column, row: Column, column: Column, as_leader: bool
    ) -> DataFrame:
        return members.filter(condition).select(
            *(group.alias("group"), row.alias("row"), column.alias("column")),
            *("doc_id", "component", F.lit(as_leader).alias("leads")),
        )

    leaders = assign_tiles(
        is_leader, hash_to_block(n_rows), explode_blocks(n_columns), True
    )
    return leaders.union(
        assign_tiles(follows, explode_blocks(n_rows), hash_to_block(n_columns), False)
    )


def _confirm(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each tile and return edges ``(a, b)`` between components."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_pylist()
        entries = list(zip(components, map(similarity.shingles, text_bytes(tile))))
        leader_flags = tile["leads"].to_pylist()
        leaders = [
            entry for entry, is_leader in zip(entries, leader_flags) if is_leader
        ]
        followers = [
            entry for entry, is_leader in zip(entries, leader_flags) if not is_leader
        ]
        parents = {component: component for component in components}

        def find_root(node: int) -> int:
            while parents[node] != node:
                parents[node] = node = parents[parents[node]]
            return node

        for leader, leader_shingles in leaders:
            for follower, follower_shingles in followers:
                low, high = sorted((find_root(leader), find_root(follower)))
                if low != high and similarity.links(leader_shingles, follower_shingles):
                    parents[high] = low
        merged = [node for node in parents if find_root(node) != node]
        columns = {"a": merged, "b": [*map(find_root, merged)]}
        return pa.table(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )

    grouped_tiles = _with_texts(tiles, texts).groupBy("group", "row", "column")
    return materialize(grouped_tiles.applyInArrow(compare_tile, "a bigint, b bigint"))


def _with_texts(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Join tile assignments onto the texts, so that each text is shuffled only to its tiles.

    A text in a large group is replicated to many tiles. It is first repartitioned by salt, with a
    few tiles per salt, so that no single task produces all its copies.
    """
    salt = F.expr(f"(`row` + `column`) DIV {TILES_PER_SALT} AS salt")
    assignment = F.struct("group", "row", "column", "component", "leads")
    assignments = tiles.groupBy("doc_id", salt).agg(
        F.collect_list(assignment).alias("seats")
    )
    joined = join_lookup(texts, assignments, ["doc_id"])
    salted = joined.filter("salt = 0").union(
        joined.filter("salt > 0").repartition("doc_id", "salt")
    )
    return salted.select("text", F.inline("seats"))


def _document_weight() -> Column:
    return F.least(F.col("n_shingles") + TEXT_WEIGHT, F.lit(BLOCK_WEIGHT // 2))


def _uniform_hash(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic value in [0, 1)."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 32)) / (1 << 32)
