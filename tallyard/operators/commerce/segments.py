"""Customer segmentation using k-means clustering on loyalty metrics."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

SEGMENT_METRICS = ("paid_orders", "average_ticket", "category_diversity")


def _with_scaled_log_features(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector of log-transformed, standardized metrics.

    The log transform prevents outliers such as resellers from dominating the clusters.
    """
    log_cols = [log1p(greatest(metric, lit(0))) for metric in metrics]
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in log_cols)).first()
    scaled_cols = (
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    )
    return df.withColumn("features", array_to_vector(array(*scaled_cols)))


def with_segments(
    df: DataFrame,
    metrics: Sequence[str] = SEGMENT_METRICS,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``segment`` cluster label to a materialized metrics DataFrame. Label values are arbitrary."""
    if df.isEmpty():
        return df.withColumn("segment", lit(0))
    features = _with_scaled_log_features(df, metrics)
    model = KMeans(
        k=segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")
