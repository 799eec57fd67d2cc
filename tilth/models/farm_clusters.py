"""Cluster farms into management classes by soil moisture, pH and vegetation index, using k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from tilth.models.training import SEED, TrainingResult
from tilth.scratch import materialize
from tilth.session import run_concurrently

log = logging.getLogger(__name__)

_FEATURE_COLUMNS = {
    "avg_moisture": "soil_moisture_pct",
    "avg_ph": "soil_ph",
    "avg_ndvi": "ndvi_index",
}


def cluster_farms(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> TrainingResult:
    """Assign each farm a 1-based ``cluster_id``. The report contains each cluster's centroid and size.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    means = readings.groupBy("farm_id").agg(
        *(avg(c).alias(name) for name, c in _FEATURE_COLUMNS.items())
    )
    farms = materialize(means.dropna(), "farm-conditions")
    feature_stats = farms.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()

    if feature_stats[0][0] is None:
        clustered = farms.withColumn("prediction", lit(0))
    else:
        standardized = (
            (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for name, (mean, stddev) in zip(
                _FEATURE_COLUMNS, feature_stats, strict=True
            )
        )
        features_df = farms.withColumn(
            "features", array_to_vector(array(*standardized))
        )
        estimators = [
            KMeans(k=num_clusters, seed=SEED + run, maxIter=100, tol=1e-3)
            for run in range(num_runs)
        ]
        models = run_concurrently(
            readings.sparkSession,
            lambda estimator: estimator.fit(features_df),
            estimators,
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features_df
        )

    assignments = clustered.select(
        *farms.columns, (col("prediction") + 1).cast("bigint").alias("cluster_id")
    )
    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("farms"), *(avg(name).alias(name) for name in _FEATURE_COLUMNS)
    )
    for centroid in sorted(centroids.collect()):
        log.info("farm cluster: %s", centroid.asDict())
    return TrainingResult(assignments, centroids)
