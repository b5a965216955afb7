"""Audience segmentation: k-means on each country's distribution of requests across resources.

Profiles stay in Spark and only the centroids are collected. MLlib's KMeans is not used because
it may leave a cluster empty and its result depends on how the input is partitioned.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, lit

from accesslens.operators.star import Star
from accesslens.sources.scratch import checkpoint

Centroid = dict[str, float]

_DISTANCE_TOLERANCE = 1e-12


def country_usage_clusters(
    star: Star, k: int = 4, max_iterations: int = 300
) -> DataFrame:
    """Return each country's `cluster_no` and its `distance` from that cluster's centroid.

    Raises RuntimeError if the clusters do not converge within `max_iterations`.
    """
    profiles = checkpoint(
        star.requests.filter("country_id IS NOT NULL")
        .groupBy("country_id", "resource_id")
        .count()
        .groupBy("country_id")
        .agg(
            F.sum("count").alias("requests"),
            expr(
                "sort_array(collect_list(struct(string(resource_id), count))) AS counts"
            ),
        )
        .selectExpr(
            "country_id",
            "requests",
            "transform_values(map_from_entries(counts), (id, n) -> n / requests) AS profile",
        )
    )
    centroids: list[Centroid] = []
    for _ in range(max_iterations):
        seeded_centroids = _seed_missing_centroids(profiles, centroids, k)
        centroids = _compute_centroids(_assign_clusters(profiles, seeded_centroids))
        if centroids == seeded_centroids:
            return star.with_country_name(
                _assign_clusters(profiles, centroids).drop("profile")
            )
    raise RuntimeError(f"the clusters did not settle in {max_iterations} iterations")


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's `cluster_no` and `distance`, or nulls if `centroids` is empty."""
    nearest_sql = """
        array_min(transform(centres, (centre, i) -> struct(
            sqrt(aggregate(
                map_values(map_zip_with(profile, centre, (id, a, b) -> nvl(a, 0) - nvl(b, 0))),
                0D, (total, gap) -> total + gap * gap)) AS distance,
            i AS cluster_no)))
    """
    centroid_array = from_json(lit(json.dumps(centroids)), "array<map<string,double>>")
    return (
        profiles.withColumn("centres", centroid_array)
        .withColumn("nearest", expr(nearest_sql))
        .select(*profiles.columns, "nearest.cluster_no", "nearest.distance")
    )


def _seed_missing_centroids(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Seed each missing centroid from the country with the largest request-weighted squared error."""
    centroids = list(centroids)
    while len(centroids) < k:
        seed_country = (
            _assign_clusters(profiles, centroids)
            .fillna({"distance": 1.0})
            .filter(col("distance") > _DISTANCE_TOLERANCE)
            .orderBy(expr("-requests * distance * distance"), "country_id")
            .first()
        )
        if seed_country is None:
            break
        centroids.append(seed_country.profile)
    return centroids


def _compute_centroids(assignments: DataFrame) -> list[Centroid]:
    """Compute each non-empty cluster's mean profile. Decimal sums are independent of row order."""
    sums_by_cluster: dict[int, dict] = {}
    shares = assignments.select("cluster_no", explode("profile")).groupBy(
        "cluster_no", "key"
    )
    totals = shares.agg(F.sum(col("value").cast("decimal(28,18)"))).collect()
    for cluster_no, resource, total in sorted(totals):
        sums_by_cluster.setdefault(cluster_no, {})[resource] = total
    # Every profile sums to 1, so a cluster's grand total equals its member count.
    return [
        {
            resource: float(total / sum(sums.values()))
            for resource, total in sums.items()
        }
        for sums in sums_by_cluster.values()
    ]
