"""Customer segmentation using k-means on standardised, log-scaled RFM features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillworks.ml.split import SEED
from tillworks.operators.features import RFM


def assign_value_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Add each customer's k-means cluster as `segment`.

    Features are log-scaled so that a few wholesalers do not dominate the centroids.
    """
    log_features = [log1p(greatest(col(name), lit(0))) for name in RFM]
    stats = customers.agg(
        *(struct(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if stats[0][0] is None:
        return customers.withColumn("segment", lit(None).cast("int"))
    scaled = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def profile_segments(segmented: DataFrame) -> DataFrame:
    """Return the customer count and mean RFM features for each segment."""
    means = (avg(name).alias(f"mean_{name}") for name in RFM)
    return segmented.groupBy("segment").agg(count("*").alias("customers"), *means)
