"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.linear import log_scale
from tillhouse.parallel import run_parallel
from tillhouse.workspace import materialize

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

_RFM_FEATURES = ("recency_days", "frequency", "monetary")


def cluster_accounts(rfm_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each account's `cluster`, numbered from the lowest-spending segment to the highest.

    The three RFM features are log-transformed and standardized before clustering.
    """
    accounts = materialize(rfm_df)
    features = [log_scale(F.col(name)) for name in _RFM_FEATURES]
    feature_stats = accounts.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        )
    ).first()
    if not any(varies for _, _, varies in feature_stats):
        return accounts.withColumn("cluster", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if varies else F.lit(0.0)
        for feature, (mean, stddev, varies) in zip(features, feature_stats, strict=True)
    ]
    features_df = accounts.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = run_parallel(
        accounts.sparkSession,
        SEEDS,
        lambda seed: KMeans(k=num_clusters, seed=seed, tol=0.02).fit(features_df),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda index: centroids[index][-1]
    )
    cluster = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *accounts.columns, cluster.cast("int").alias("cluster")
    )
