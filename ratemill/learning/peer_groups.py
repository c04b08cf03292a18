"""Cluster countries into peer groups using k-means on median depreciation, inflation, unemployment and growth."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    median,
    stddev_pop,
    struct,
    when,
)

from ratemill.functions.numbers import has_variation
from ratemill.plans.panel import MACRO_MEASURES, read_panel
from ratemill.scratch import materialize

NUM_CLUSTERS = 4
PROFILE_FEATURES = {
    f"median_{measure}": measure for measure in ("log_change", *MACRO_MEASURES)
}
POINTS_PER_TASK = 200_000
MAX_ITERATIONS = 100
SEED = 7


def build_country_profiles(panel: DataFrame) -> DataFrame:
    """Compute exact medians per country, which are robust to a crisis year. Drop countries missing any of the four."""
    medians = (
        median(measure).alias(name) for name, measure in PROFILE_FEATURES.items()
    )
    return panel.groupBy("country_code").agg(*medians).dropna()


def assign_peer_groups(
    profiles: DataFrame, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a `cluster_id` column, with clusters numbered in ascending order of centroid depreciation."""
    profiles = materialize(profiles)
    moments = (
        struct(avg(name), when(has_variation(col(name)), stddev_pop(name)))
        for name in PROFILE_FEATURES
    )
    row_count, *feature_stats = profiles.agg(count("*"), *moments).first()
    if row_count < 2:
        return profiles.withColumn("cluster_id", lit(0))

    standardised = [
        F.round((col(name) - mean) / stddev, 9) if stddev else lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, feature_stats)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))
    # Seeded initialisation depends on partitioning and row order, so both must be determined by the data alone.
    n_partitions = math.ceil(row_count / POINTS_PER_TASK)
    training_df = features_df.repartition(
        n_partitions, "country_code"
    ).sortWithinPartitions("country_code")
    model = KMeans(k=n_clusters, seed=SEED, maxIter=MAX_ITERATIONS, tol=1e-3).fit(
        training_df
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *profiles.columns, cluster_ids[col("prediction")].alias("cluster_id")
    )


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's median depreciation, inflation, unemployment and growth, and its cluster (one of four)."""
    return assign_peer_groups(build_country_profiles(read_panel(spark, data_dir)))
