"""User segmentation by click volume, active days and share of clicks on the top result."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    ln,
    stddev_pop,
    struct,
)

from clickwake.models.examples import repartition_deterministically
from clickwake.operators.columns import row_count, filter_not_null
from clickwake.sources.scratch import materialize

_FEATURE_COLUMNS = ("cnt", "active_days", "top1_share")


def segment_users(log: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Assign each user a ``segment`` using k-means on standardised ln(clicks), active days and rank-1 click share.

    Segments are numbered in ascending order of click volume.
    """
    user_features = materialize(
        filter_not_null(log, "u_id")
        .groupBy("u_id")
        .agg(
            row_count(),
            count_distinct("log_date").cast("int").alias("active_days"),
            (count_if(col("result_rank") == 1) / count("*")).alias("top1_share"),
        )
    )
    raw_features = [ln("cnt"), col("active_days"), col("top1_share")]
    feature_stats = user_features.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in raw_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(raw_features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return user_features.select("u_id", lit(0).alias("segment"), *_FEATURE_COLUMNS)

    feature_vector = array_to_vector(array(*scaled_features))
    # Most users share their feature values with many others, so train on one weighted point per combination.
    weighted_points = materialize(
        user_features.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("users"))
    )
    examples = repartition_deterministically(
        weighted_points, weighted_points.count(), *_FEATURE_COLUMNS
    ).withColumn("features", feature_vector)
    model = KMeans(
        k=num_segments, weightCol="users", seed=seed, maxIter=50, tol=0.005
    ).fit(examples)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_to_segment = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    clustered = model.transform(user_features.withColumn("features", feature_vector))
    return clustered.select(
        "u_id",
        get(cluster_to_segment, "prediction").alias("segment"),
        *_FEATURE_COLUMNS
    )
