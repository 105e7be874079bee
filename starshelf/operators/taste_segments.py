"""User segmentation by k-means clustering of latent factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.numeric import squared_distance
from starshelf.operators.partitioning import repartition_if_small
from starshelf.scratch import materialize

MAX_ITERATIONS = 20


def assign_segments(users: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Add a k-means ``segment`` to ``user_no, features``. The segment count is capped at the number of distinct vectors."""
    vectors = users.select("user_no", "features")
    distinct_vectors = materialize(vectors.groupBy("features").count())
    k = min(n_segments, distinct_vectors.count())
    if k < 2:
        return vectors.withColumn("segment", F.lit(0))
    # Spark's solver fails with fewer than k initial centroids. Sampling them from distinct vectors prevents that.
    k_means = KMeans(k=k, initMode="random", maxIter=MAX_ITERATIONS, seed=seed)
    k_means.setParams(featuresCol="point", weightCol="count", predictionCol="segment")
    point = array_to_vector("features").alias("point")
    model = k_means.fit(
        repartition_if_small(distinct_vectors, "features")
        .sortWithinPartitions("features")
        .select(point, "count")
    )
    return materialize(model.transform(vectors.select("*", point)).drop("point"))


def centres(assignments: DataFrame, width: int) -> DataFrame:
    """Return one row per segment with its user count (``n_users``) and centroid (``centre``)."""
    centroid = F.array(*(F.avg(F.col("features")[i]) for i in range(width)))
    return assignments.groupBy("segment").agg(
        F.count("*").alias("n_users"), centroid.alias("centre")
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame, width: int
) -> DataFrame:
    """Return each user's squared ``distance`` to their segment's centroid.

    There is only one centroid per segment, so the centroids are small enough to broadcast.
    """
    distance = squared_distance("features", "centre", width).alias("distance")
    return assignments.join(F.broadcast(centroids), "segment").select(
        "user_no", "segment", distance
    )
