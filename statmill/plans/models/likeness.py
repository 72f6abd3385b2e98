"""Similarity search and clustering of series over a year range, independent of level and scale."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.operators.neighbours import nearest_neighbours
from statmill.plans.reports.defaults import END_YEAR, START_YEAR
from statmill.sources.inputs import read_input
from statmill.sources.points import build_series_profiles
from statmill.storage.scratch import materialize_with_metric, new_scratch_path
from statmill.storage.tables import Table


def similar_series(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    recall: float = 0.95,
) -> DataFrame:
    """Find each series' ``count`` nearest neighbours by correlation of quarterly values.

    The correlations are exact, but the search is approximate and targets the given ``recall``.
    """
    profiles = build_series_profiles(
        read_input(spark, data_dir, "observations"), start_year, end_year
    )
    # Pearson correlation is the dot product of two profiles normalized to unit length.
    vectors = profiles.selectExpr(
        "series_id AS id",
        "transform(profile, score -> score / sqrt(size(profile) - 1)) AS vector",
    )
    return nearest_neighbours(vectors, count, recall=recall).selectExpr(
        "id AS series_id",
        "place",
        "neighbour AS neighbour_id",
        "greatest(-1, least(1, similarity)) AS correlation",
    )


def series_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    clusters: int = 8,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    iterations: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster the series' standardized profiles with k-means and save the centroids.

    ``distance`` is the Euclidean distance from a series' profile to its cluster's mean profile.
    """
    target = target or new_scratch_path(spark, "clusters")
    profiles = build_series_profiles(
        read_input(spark, data_dir, "observations"), start_year, end_year
    )
    profiles, n_series = materialize_with_metric(profiles, F.count("*"))
    if n_series and clusters > 1:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        # The default block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            predictionCol="cluster",
            k=clusters,
            maxIter=iterations,
            seed=seed,
            solver="row",
        )
        assignments = kmeans.fit(features).transform(features)
    else:
        assignments = profiles.withColumn("cluster", F.lit(0))

    mean_exprs = (
        F.expr(f"avg(profile[{quarter}])")
        for quarter in range(4 * (end_year - start_year + 1))
    )
    centroids = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_series"), F.array(*mean_exprs).alias("centre")
    )
    centroids = Table(spark, f"{target}/cluster_centres").replace(centroids).read()
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    broadcast_centroids = F.broadcast(centroids)  # Only one row per cluster.
    return assignments.join(broadcast_centroids, "cluster").select(
        "series_id", "cluster", distance.alias("distance")
    )
