"""Compare journeys by the shape of their price curves, independent of price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.neighbours import nearest_neighbours
from faretrail.operators.history import build_fare_history, filter_within_horizon
from faretrail.scratch import checkpoint

SHAPE_WEEKS = 6


def curve_shapes(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return each journey's mean log fare for each of the six weeks before departure, centred on their mean.

    Journeys missing a fare in any of these weeks are excluded.
    """
    weekly_means = ", ".join(
        f"avg(IF(lead_week = {week}, ln(price), NULL))" for week in range(SHAPE_WEEKS)
    )
    overall_mean = (
        f"aggregate(weekly, 0D, (total, week) -> total + week) / {SHAPE_WEEKS}"
    )
    return (
        filter_within_horizon(build_fare_history(offers, journeys))
        .where(f"lead_week < {SHAPE_WEEKS}")
        .groupBy("journey_id")
        .agg(F.expr(f"array({weekly_means}) AS weekly"))
        .withColumn("level", F.expr(overall_mean))
        .where("level IS NOT NULL")
        # Round so that identical curves compare equal regardless of floating-point summation order.
        .selectExpr(
            "journey_id", "transform(weekly, week -> round(week - level, 9)) AS shape"
        )
    )


def find_similar_curves(shapes: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each journey's nearest neighbours by curve shape, across all routes."""
    neighbours = nearest_neighbours(shapes, SHAPE_WEEKS, num_neighbours)
    return neighbours.toDF("journey_id", "neighbour_rank", "neighbour_id", "distance")


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each shape a `cluster_id` using k-means. Yields fewer clusters if there are too few distinct shapes."""
    shapes = checkpoint(shapes)
    # MLlib cannot fit fewer than two distinct points.
    if shapes.selectExpr("min(shape) <=> max(shape)").first()[0]:
        return shapes.withColumn("cluster_id", F.lit(0))
    vectors = shapes.withColumn("features", array_to_vector(F.col("shape")))
    model = KMeans(
        k=num_clusters, seed=seed, tol=1e-3, maxIter=100, predictionCol="cluster_id"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid (mean shape)."""
    weekly_means = ", ".join(f"avg(shape[{week}])" for week in range(SHAPE_WEEKS))
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("journey_count"),
        F.expr(f"array({weekly_means}) AS mean_shape"),
    )


def compute_centroid_distances(clustered: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each journey's shape to its cluster centroid."""
    squared_distance = " + ".join(
        f"pow(shape[{week}] - mean_shape[{week}], 2)" for week in range(SHAPE_WEEKS)
    )
    # There is one profile per cluster, so the broadcast does not grow with the data.
    return clustered.join(F.broadcast(profiles), "cluster_id").selectExpr(
        "journey_id", "cluster_id", f"sqrt({squared_distance}) AS distance"
    )
