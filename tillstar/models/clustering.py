"""K-means clustering that handles small inputs and assigns deterministic cluster IDs."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    xxhash64,
)

from tillstar.models import SEED
from tillstar.operators.concurrency import run_concurrently

# Below this many distinct points per cluster, the default two init steps may find too few centres.
_SUFFICIENT_POINTS_FACTOR = 20


def assign_clusters(
    df: DataFrame,
    features_col: str,
    cluster_col: str,
    max_clusters: int,
    steps: int,
    starts: int = 1,
) -> DataFrame:
    """Add ``cluster_col`` with zero-based cluster IDs, ordered by the centroid's last coordinate.

    K-means can converge to a poor local optimum, so it is fitted ``starts`` times and the model
    with the lowest training cost is used.
    """
    # Spark's k-means fails if it ends up with fewer than k centres.
    distinct_count = df.agg(
        approx_count_distinct(xxhash64(features_col), 0.02)
    ).first()[0]
    num_clusters = min(max_clusters, distinct_count)
    if num_clusters < 2:
        return df.withColumn(cluster_col, lit(0))
    kmeans = partial(
        KMeans,
        k=num_clusters,
        featuresCol=features_col,
        predictionCol=cluster_col,
        initSteps=(
            2
            if distinct_count >= _SUFFICIENT_POINTS_FACTOR * num_clusters
            else 2 * num_clusters
        ),
        maxIter=steps,
        tol=0.005,
    )
    fit_actions = {
        run: partial(kmeans(seed=SEED + run).fit, df) for run in range(starts)
    }
    models = run_concurrently(df.sparkSession, fit_actions).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    sorted_ids = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster][::-1])
    )
    cluster_id = array_position(lit(sorted_ids), col(cluster_col)) - 1
    return best_model.transform(df).withColumn(cluster_col, cluster_id.cast("int"))
