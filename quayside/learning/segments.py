"""Cluster suppliers by shipment frequency, spend, product diversity and recency with Spark ML k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import sum_columns
from quayside.sources.scratch import materialize

FEATURES = ("line_count", "GrandTotal_INR", "code_count", "idle_days")
_SPEND_FEATURE_INDEX = FEATURES.index("GrandTotal_INR")


def supplier_activity(lines_df: DataFrame) -> DataFrame:
    """Return the line count, landed cost, distinct HS code count and idle days for each non-null supplier.

    ``idle_days`` is the number of days from the supplier's last shipment to the latest date in the dataset.
    """
    suppliers_df = materialize(
        lines_df.groupBy("IEC").agg(
            F.count("*").alias("line_count"),
            *sum_columns("GrandTotal_INR"),
            F.count_distinct("HS_CODE").alias("code_count"),
            F.max(F.col("DATE").cast("date")).alias("last_day"),
        ),
        "supplier-activity",
    )
    idle_days = F.datediff(suppliers_df.agg(F.max("last_day")).scalar(), "last_day")
    return (
        suppliers_df.filter(F.col("IEC").isNotNull())
        .withColumn("idle_days", idle_days)
        .select("IEC", *FEATURES)
    )


def _with_scaled_features(activity_df: DataFrame) -> DataFrame:
    """Add ``point``: the supplier's log-transformed features, standardized to zero mean and unit variance."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FEATURES
    ]
    stats = activity_df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    scaled = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
    ]
    return activity_df.withColumn("point", F.array(*scaled))


def _fit_centroids(
    points_df: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, or the distinct points if there are too few to cluster."""
    distinct_rows = points_df.select("point").distinct().take(num_segments + 1)
    if len(distinct_rows) <= num_segments:
        return [row.point for row in distinct_rows]
    features_df = points_df.select(array_to_vector("point").alias("features"))
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
        for seed in range(num_runs)
    )
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]


def supplier_segments(
    lines_df: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return :func:`supplier_activity` with a ``segment`` column, numbered from 1 in descending order of spend.

    K-means is run ``num_runs`` times with different fixed seeds, and the model with the lowest training cost is used.
    """
    activity_df = supplier_activity(lines_df)
    points_df = materialize(_with_scaled_features(activity_df), "supplier-points")
    centroids = sorted(
        _fit_centroids(points_df, num_segments, num_runs),
        key=lambda centroid: (-centroid[_SPEND_FEATURE_INDEX], centroid),
    )

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            F.pow(F.col("point")[i] - coordinate, 2)
            for i, coordinate in enumerate(centroid)
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    segment = F.array_position(distances, F.array_min(distances)).cast("int")
    return points_df.select(*activity_df.columns, segment.alias("segment"))
