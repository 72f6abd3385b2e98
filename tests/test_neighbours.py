"""Tests comparing approximate nearest neighbour search with a brute-force baseline."""

import numpy as np
import pytest

from statmill.operators.neighbours import CELL_ROWS, cells_per_level, nearest_neighbours


def measure_search_recall(spark, points: np.ndarray, **options) -> float:
    """Validate the search results and return recall@k, with a similarity tolerance of 0.01."""
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    vectors = spark.createDataFrame(rows, "id string, vector array<double>")
    result = (
        nearest_neighbours(vectors, 5, **options)
        .toPandas()
        .astype({"id": int, "neighbour": int})
    )
    result = result.sort_values(["id", "place"])

    k = min(5, len(points) - 1)
    exact_sim = points @ points.T
    np.fill_diagonal(exact_sim, -np.inf)
    assert result["place"].tolist() == list(range(1, k + 1)) * len(points)
    assert not result.duplicated(["id", "neighbour"]).any()
    assert np.allclose(
        result["similarity"], exact_sim[result["id"], result["neighbour"]], atol=1e-12
    )
    assert (np.diff(result["similarity"].to_numpy().reshape(-1, k)) <= 0).all()
    return (result["similarity"] >= np.sort(exact_sim)[result["id"], -k] - 0.01).mean()


def test_high_recall_on_gaussian_noise(spark):
    assert (
        measure_search_recall(spark, np.random.default_rng(0).normal(size=(2000, 24)))
        >= 0.93
    )


def test_high_recall_with_duplicates_and_skewed_cells(spark):
    rng = np.random.default_rng(1)
    walks = rng.normal(size=(600, 24)).cumsum(axis=1)
    duplicates = np.repeat(walks[:1], 300, axis=0)
    near_duplicates = walks[1] + rng.normal(size=(300, 24)) * 0.02
    assert (
        measure_search_recall(
            spark, np.vstack([walks, duplicates, near_duplicates]), block_rows=40
        )
        >= 0.93
    )


def test_high_recall_with_multilevel_tree(spark):
    walks = np.random.default_rng(3).normal(size=(2000, 24)).cumsum(axis=1)
    assert cells_per_level(len(walks), cell_rows=8) == [7, 45, 299]
    assert (
        measure_search_recall(
            spark, np.vstack([walks, walks[:20], walks[:20]]), cell_rows=8
        )
        >= 0.93
    )


@pytest.mark.parametrize("size", [2, 10**3, 10**6, 10**7, 10**9, 10**12])
def test_tree_fanout_and_depth_are_bounded(size):
    counts = np.array([1, *cells_per_level(size), size])
    assert (counts[1:] / counts[:-1] <= CELL_ROWS).all() and len(counts) <= 5


@pytest.mark.parametrize("size", [2, 6])
def test_full_recall_on_small_inputs(spark, size):
    assert (
        measure_search_recall(spark, np.random.default_rng(2).normal(size=(size, 24)))
        == 1
    )


def test_single_vector_has_no_neighbours(spark):
    vectors = spark.createDataFrame([("a", [1.0])], "id string, vector array<double>")
    assert nearest_neighbours(vectors, 5).isEmpty()
