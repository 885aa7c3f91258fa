"""K-means clustering of rooms by their daily humidity profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import HOUR_SECONDS
from dewline.operators.mart import filter_measured
from dewline.operators.rooms import ROOM_KEY, join_rooms_by_sensor
from dewline.session import materialize

NUM_CLUSTERS = 4
HOURS_PER_DAY = 24
SEED = 42
MAX_ITERATIONS = 200
# Clustering has converged once no centroid moves further than this, in percentage points.
CONVERGENCE_TOLERANCE = 0.001

Centroid = list[float]


def humidity_profiles(mart_df: DataFrame, rooms_df: DataFrame) -> DataFrame:
    """Return an array of mean humidity by UTC hour for each room with data for all 24 hours."""
    hour = F.pmod(
        F.floor(F.unix_seconds("bucket_15min") / HOUR_SECONDS), F.lit(HOURS_PER_DAY)
    )
    hourly_means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        join_rooms_by_sensor(filter_measured(mart_df), rooms_df, "hum_sensor")
        .groupBy(*ROOM_KEY, hour.alias("hour"))
        .agg(F.avg("avg_value").alias("mean"))
        .groupBy(*ROOM_KEY)
        .agg(hourly_means.alias("profile"))
        .filter(F.size("profile") == HOURS_PER_DAY)
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster profiles with k-means, assigning ``cluster_id`` by ascending centroid humidity.

    No cluster is empty. Returns fewer clusters only if there are too few distinct profiles.
    """
    profiles_df = materialize(profiles_df)
    centroids, means = _refine_centroids(
        profiles_df, _fit_k_means(profiles_df, num_clusters), num_clusters
    )
    humidity_order = sorted(range(len(means)), key=lambda index: sum(means[index]))
    cluster_ids = F.lit(
        [humidity_order.index(index) for index in range(len(means))]
    ).cast("array<int>")
    return _assign_nearest_centroid(profiles_df, centroids).select(
        *ROOM_KEY,
        (_array_sum(F.col("profile")) / HOURS_PER_DAY).alias("mean_hum"),
        F.get(cluster_ids, "nearest").alias("cluster_id"),
        _distance_to(F.get(_centroids_literal(means), "nearest")).alias("distance"),
    )


def _fit_k_means(profiles_df: DataFrame, num_clusters: int) -> list[Centroid]:
    # MLlib fails with fewer than k initial centroids, and k or fewer profiles need no fitting.
    distinct_rows = profiles_df.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_rows) <= num_clusters:
        return [row.profile for row in distinct_rows]
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        seed=SEED,
    )
    model = k_means.fit(
        profiles_df.select(array_to_vector("profile").alias("features"))
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_centroids(
    profiles_df: DataFrame, centroids: list[Centroid], num_clusters: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Return converged centroids with no empty clusters, and the exact mean of each cluster.

    MLlib's centroids rarely need refinement, but it can leave a cluster empty. An empty cluster
    is reinitialized with the profile furthest from its centroid.
    """
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    for _ in range(MAX_ITERATIONS):
        stats_df = (
            _assign_nearest_centroid(profiles_df, centroids)
            .groupBy("nearest")
            .agg(
                mean_profile.alias("mean"),
                F.max(F.struct("distance", "profile")).alias("outlier"),
                (F.min("profile") != F.max("profile")).alias("is_mixed"),
            )
        )
        cluster_stats = sorted(stats_df.collect())
        means = [row.mean for row in cluster_stats]
        outliers = [row.outlier for row in cluster_stats if row.is_mixed]
        if len(cluster_stats) < num_clusters and outliers:
            centroids = [*means, max(outliers).profile]
        elif (
            len(cluster_stats) < len(centroids)
            or max(map(math.dist, centroids, means), default=0) > CONVERGENCE_TOLERANCE
        ):
            centroids = means
        else:
            return centroids, means
    raise RuntimeError(
        f"The room clusters have not settled after {MAX_ITERATIONS} steps."
    )


def _assign_nearest_centroid(
    profiles_df: DataFrame, centroids: list[Centroid]
) -> DataFrame:
    """Add the index of the ``nearest`` centroid and the ``distance`` to it."""
    distances_df = profiles_df.withColumn(
        "distances", F.transform(_centroids_literal(centroids), _distance_to)
    )
    min_distance = F.array_min("distances")
    nearest_index = (F.array_position("distances", min_distance) - 1).cast("int")
    return distances_df.withColumns(
        {"nearest": nearest_index, "distance": min_distance}
    )


def _centroids_literal(centroids: list[Centroid]) -> Column:
    return F.lit(centroids).cast("array<array<double>>")


def _array_sum(array_col: Column) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def _distance_to(centre: Column) -> Column:
    return F.sqrt(_array_sum(F.zip_with("profile", centre, lambda x, y: (x - y) ** 2)))
