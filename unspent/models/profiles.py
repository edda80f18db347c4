"""Card spending profiles from k-means clustering of the monthly redemption curves of expired cards."""

from math import ceil

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    lit,
    transform,
    xxhash64,
    zip_with,
)

from unspent.functions.literals import array_literal
from unspent.functions.money import clamp, value_or_zero
from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.lifecycle import card_activity, expired_cards, monthly_flows
from unspent.sources.scratch import materialize

MAX_ITERATIONS = 100
# K-means stops once no centroid moves further than this. Very few cards still change cluster at that point.
TOLERANCE = 0.005
# Curves take a few bytes each on disk, but hundreds in the cache that every k-means iteration reads.
CURVES_PER_TASK = 100_000


def redemption_curves(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Return the `curve` of cumulative redeemed share by age for each expired card with a positive face value."""
    cards = (
        expired_cards(ledgers, lifetime)
        .filter(col("issued_amount") > 0)
        .select("card_id", "cohort", "face")
    )
    age = col("age")
    flow = col("flow")
    face_value = col("face")
    return (
        card_activity(
            cards, monthly_flows(ledgers.redemptions, cards), lifetime, keep_unused=True
        )
        .groupBy("card_id", face_value)
        .agg(
            array(
                *(
                    F.sum(value_or_zero(age <= as_of_age, flow))
                    for as_of_age in range(lifetime)
                )
            ).alias("nets")
        )
        .select(
            "card_id",
            transform("nets", lambda net: clamp(net, face_value) / face_value).alias(
                "curve"
            ),
        )
    )


def redemption_profiles(
    ledgers: Ledgers,
    num_clusters: int = 6,
    seed: int = 0,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Return each expired card's `cluster` and the `squared_distance` from its curve to the cluster centroid.

    Cluster IDs are arbitrary. There are fewer than `num_clusters` clusters if there are fewer distinct curves.
    """
    curves = materialize(redemption_curves(ledgers, lifetime), "curves")
    curves = curves.withColumn("features", array_to_vector("curve"))
    # MLlib fails unless there are at least two distinct curves.
    num_cards, min_hash, max_hash = curves.agg(
        count("*"), F.min(xxhash64("curve")), F.max(xxhash64("curve"))
    ).first()
    if min_hash == max_hash:
        clustered = curves.withColumn("cluster", lit(0))
    else:
        # MLlib's block solver also fails if there are fewer distinct curves than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            solver="row",
            initSteps=3,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        num_partitions = ceil(num_cards / CURVES_PER_TASK)
        repartitioned = curves.repartition(
            num_partitions, "card_id"
        ).sortWithinPartitions("card_id")
        training_data = (
            repartitioned if num_partitions > curves.rdd.getNumPartitions() else curves
        )
        clustered = (
            kmeans.fit(training_data)
            .transform(curves)
            .withColumnRenamed("prediction", "cluster")
        )

    # Recompute the centroids, because the model's centers are the means of its second-to-last assignment.
    centroids = np.zeros((num_clusters, lifetime))
    for cluster, mean in (
        clustered.groupBy("cluster").agg(Summarizer.mean(col("features"))).collect()
    ):
        centroids[cluster] = mean.toArray()
    residuals = zip_with(
        "curve",
        array_literal(centroids)[col("cluster")],
        lambda share, mean: share - mean,
    )
    squared_distance = aggregate(residuals, lit(0.0), lambda acc, x: acc + x * x)
    return clustered.select(
        "card_id", "cluster", squared_distance.alias("squared_distance")
    )
