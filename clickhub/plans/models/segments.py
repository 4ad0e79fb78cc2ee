"""Segment visitors by behaviour using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from clickhub.plans.traffic.visitors import compute_visitor_totals
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.scratch import materialize

SEGMENT_FEATURES = ("visits", "pageviews", "total_seconds", "conversions")


def add_segment(
    df: DataFrame, feature_columns: Sequence[str], num_segments: int = 5
) -> DataFrame:
    """Add ``segment``, the k-means cluster label, numbered from least to most active.

    Features are log-transformed and standardized so that a few bots don't dominate the clustering.
    """
    df = materialize(df)
    log_features = [log1p(name) for name in feature_columns]
    distinct_count, means, stddevs = df.agg(
        count_distinct(*feature_columns),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if distinct_count < 2:
        return df.withColumn("segment", lit(0))

    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features = array_to_vector(array(*scaled))
    # Most feature vectors are heavily duplicated, so fit on distinct points weighted by count.
    weighted_points = (
        df.groupBy(*feature_columns).count().withColumn("features", features)
    )
    model = KMeans(
        k=min(num_segments, distinct_count),
        # The default of two initialization steps can yield too few centroids on small datasets.
        initSteps=5,
        weightCol="count",
        maxIter=50,
        tol=0.01,
        seed=1,
    ).fit(weighted_points)

    activity_scores = [centroid.sum() for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(activity_scores)), key=activity_scores.__getitem__
    )
    segment = array_position(lit(ranked_clusters), col("prediction")).cast("int") - 1
    predictions = model.transform(df.withColumn("features", features))
    return predictions.select(*df.columns, segment.alias("segment"))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by visits, page views, time spent and conversions."""
    totals = compute_visitor_totals(read_timed_requests(spark, data_dir))
    return add_segment(totals.select("guid", *SEGMENT_FEATURES), SEGMENT_FEATURES)
