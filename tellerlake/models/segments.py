"""K-means segmentation of cards by usage pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.models.features import card_profiles, transaction_features
from tellerlake.session import materialize

FEATURES = ("log_txn_cnt", "log_amount", "deposit_share", "night_share")


def segment_cards(
    transactions: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each card with its features and zero-based ``segment_no``.

    Features are standardised before clustering so that they have equal weight.
    """
    cards = materialize(
        card_profiles(transaction_features(transactions)).select(
            "card_id",
            F.log1p("txn_cnt").alias("log_txn_cnt"),
            F.col("mean_log_amount").alias("log_amount"),
            "deposit_share",
            "night_share",
        )
    )
    means, stddevs = cards.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if stddev
    ]
    if not standardised:
        return cards.withColumn("segment_no", F.lit(0))

    features_df = cards.withColumn("features", array_to_vector(F.array(*standardised)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment_no"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
