"""Cluster assets by their time-of-day usage profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit, pmod, when

from plantroom.functions.clock import HOUR, time_bucket
from plantroom.functions.measures import is_running
from plantroom.runtime.scratch import materialize

BLOCK_HOURS = 6
SHARES = {f"share_{start:02d}": start for start in range(0, 24, BLOCK_HOURS)}


def usage_profiles(readings: DataFrame) -> DataFrame:
    """Return each asset's share of running readings per block of the UTC day.

    Assets that have no readings in one or more blocks are dropped.
    """
    block_start = pmod(
        time_bucket("timestamp", BLOCK_HOURS * HOUR) * BLOCK_HOURS, lit(24)
    )
    running_flag = is_running().eqNullSafe(True).cast("int")
    shares = [
        avg(when(block_start == start, running_flag)).alias(name)
        for name, start in SHARES.items()
    ]
    return readings.groupBy("asset_id").agg(*shares).dropna()


def cluster_usage_profiles(
    readings: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Return `usage_profiles` with a k-means ``cluster_id``; the numbering is arbitrary.

    With fewer distinct profiles than ``num_clusters``, each one gets its own cluster.
    """
    profiles = materialize(usage_profiles(readings))
    # Cap k because MLlib fails if it finds fewer initial centroids than requested clusters.
    effective_k = profiles.select(*SHARES).distinct().limit(num_clusters).count()
    if effective_k < 2:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*SHARES)))
    k_means = KMeans(
        k=effective_k, seed=seed, initSteps=4, maxIter=50, predictionCol="cluster_id"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
