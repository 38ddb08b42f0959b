"""Cluster households by their distribution of spend across categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.money import safe_divide, total
from hearthledger.operators.books import Books
from hearthledger.sources.workspace import materialise


def build_spending_profiles(books: Books) -> tuple[DataFrame, list[str]]:
    """Return each household's share of spend per category, along with the category names.

    Profiles cover the top categories across all households, plus a final share for all the rest.
    """
    spend = materialise(
        books.expenses.filter(F.col("category").isNotNull())
        .groupBy("household_id", "category")
        .agg(total("spend").alias("spend")),
        "category-spend",
    )
    totals = spend.groupBy("category").agg(total("spend").alias("spend"))
    top_categories = totals.orderBy(F.desc("spend"), "category").take(
        books.policy.top_categories
    )
    names = [row.category for row in top_categories]
    conditions = [
        *(F.col("category") == name for name in names),
        ~F.col("category").isin(names),
    ]
    # Whole cents convert to doubles exactly, so equal proportions give identical profiles.
    shares = (
        safe_divide(total("spend", cond) * 100, total("spend") * 100)
        for cond in conditions
    )
    profiles = spend.groupBy("household_id").agg(
        total("spend").alias("total_spend"), F.array(*shares).alias("profile")
    )
    return materialise(profiles, "spending-profiles"), names


def segment_households(books: Books, segments: int = 5, seed: int = 1) -> DataFrame:
    """Assign each household a k-means ``segment`` and its ``distance`` to the segment's centroid.

    No segment is empty. Fewer than ``segments`` are returned only if there are too few distinct
    profiles.
    """
    profiles, categories = build_spending_profiles(books)
    distinct = [
        row.profile for row in profiles.select("profile").distinct().take(segments + 1)
    ]
    if len(distinct) > segments:
        points = profiles.withColumn("features", array_to_vector(F.col("profile")))
        kmeans = KMeans(
            k=segments, seed=seed, predictionCol="cluster", maxIter=100, tol=1e-9
        )
        clustered = kmeans.fit(points).transform(points)
    else:
        sorted_profiles = F.lit(sorted(distinct)).cast("array<array<double>>")
        clustered = profiles.withColumn(
            "cluster", F.array_position(sorted_profiles, F.col("profile"))
        )

    clustered, centroids = _fill_empty_clusters(
        clustered, min(segments, len(distinct)), len(categories) + 1
    )
    cluster_ids = F.lit(sorted(centroids)).cast("array<bigint>")
    return clustered.select(
        "household_id",
        "total_spend",
        F.array_position(cluster_ids, F.col("cluster")).alias("segment"),
        _distance_to_centroid(centroids).alias("distance"),
    )


def _fill_empty_clusters(
    clustered: DataFrame, num_clusters: int, num_features: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Replace each empty k-means cluster by splitting off the profile farthest from its centroid."""
    centroids = _compute_centroids(clustered, num_features)
    while len(centroids) < num_clusters:
        is_mixed = (F.min("profile") != F.max("profile")).alias("is_mixed")
        mixed_clusters = clustered.groupBy("cluster").agg(is_mixed).filter("is_mixed")
        candidates = clustered.join(mixed_clusters, "cluster", "left_semi")
        outlier = (
            candidates.orderBy(F.desc(_distance_to_centroid(centroids)), "profile")
            .first()
            .profile
        )
        new_cluster = F.when(F.col("profile") == F.lit(outlier), max(centroids) + 1)
        clustered = clustered.withColumn("cluster", F.coalesce(new_cluster, "cluster"))
        centroids = _compute_centroids(clustered, num_features)
    return clustered, centroids


def _compute_centroids(
    clustered: DataFrame, num_features: int
) -> dict[int, list[float]]:
    centroid = F.array(*(F.avg(F.col("profile")[i]) for i in range(num_features)))
    return dict(clustered.groupBy("cluster").agg(centroid).collect())


def _distance_to_centroid(centroids: dict[int, list[float]]) -> Column:
    cases = (
        F.when(F.col("cluster") == cluster, F.lit(centroids[cluster]))
        for cluster in centroids
    )
    centroid = F.coalesce(*cases, F.col("profile"))
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
