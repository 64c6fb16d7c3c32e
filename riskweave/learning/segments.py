"""Behavioural segmentation using k-means on document vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.vectors import distance, mean_vector
from riskweave.learning.linear import UNBOUNDED_MAX_ITER
from riskweave.sources.scratch import materialize

NUM_SEGMENTS = 8

# K-means can produce an empty cluster, in which case it is restarted with another seed.
NUM_RESTARTS = 8


def assign_segments(vectors: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Run k-means on ``vector`` until convergence and add each row's cluster ID as ``segment``.

    Vectors are deduplicated and weighted by their counts before fitting.
    """
    vectors = materialize(vectors)
    distinct_vectors = materialize(vectors.groupBy("vector").count())
    num_distinct = distinct_vectors.count()
    if num_distinct < 2:
        return vectors.withColumn("segment", F.lit(0))
    features = array_to_vector("vector")
    k = min(num_segments, num_distinct)
    for seed in range(NUM_RESTARTS):
        # Random init on distinct points always gives k centres; k-means|| can give fewer and fail.
        model = KMeans(
            k=k,
            weightCol="count",
            predictionCol="segment",
            initMode="random",
            seed=seed,
            maxIter=UNBOUNDED_MAX_ITER,
        ).fit(distinct_vectors.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(vectors.withColumn("features", features)).drop("features")


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return each segment's centroid (``centre``) and document count."""
    return assignments.groupBy("segment").agg(
        mean_vector("vector").alias("centre"), F.count("*").alias("documents")
    )


def with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace each row's ``vector`` with its ``distance`` to the segment centroid."""
    centroid_lookup = F.broadcast(centroids.select("segment", "centre"))
    return assignments.join(centroid_lookup, "segment").select(
        *assignments.drop("vector").columns,
        distance("vector", "centre").alias("distance")
    )
