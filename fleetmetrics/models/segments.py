"""Customer segmentation by rental frequency, spend and duration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.functions.times import to_hours
from fleetmetrics.operators.prepare import filter_not_null
from fleetmetrics.operators.totals import rental_totals
from fleetmetrics.session import checkpoint

_FEATURE_COLUMNS = ("rentals", "total_spent", "total_hours")
_MIN_STDDEV = 1e-9


def cluster_customers(rentals: DataFrame, k: int = 5) -> DataFrame:
    """Return each customer's rentals, spend and hours, with one of at most ``k`` k-means segments.

    The three features are log-transformed and standardized. Segments are numbered from 1
    by ascending mean spend.
    """
    customers = checkpoint(
        rental_totals(
            filter_not_null(rentals, "user_id"), "user_id", timed=True
        ).select(
            "user_id",
            "rentals",
            zero_if_null("revenue").alias("total_spent"),
            to_hours(zero_if_null("seconds")).alias("total_hours"),
        )
    )
    if k == 1 or customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))
    points = customers.withColumn("point", F.array(*_standardize_features(customers)))
    clustered = points.withColumn(
        "cluster", _nearest_centroid(_fit_centroids(points, k))
    )
    mean_spends = (
        clustered.groupBy("cluster").agg(F.avg("total_spent").alias("mean")).collect()
    )
    order = [
        row.cluster
        for row in sorted(mean_spends, key=lambda row: (row.mean, row.cluster))
    ]
    segment = F.array_position(F.lit(order), F.col("cluster")).cast("int")
    return clustered.select(*customers.columns, segment.alias("segment"))


def _standardize_features(customers: DataFrame) -> list[Column]:
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS]
    stats = customers.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    return [
        (x - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Fit distributed k-means on all points. Too few distinct points yield fewer centroids."""
    # The block solver fails when there are fewer than ``k`` centroids.
    kmeans = KMeans(k=k, solver="row", seed=0, maxIter=40, tol=0.01)
    model = kmeans.fit(points.select(array_to_vector(F.col("point")).alias("features")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *[
            sum(
                (F.col("point")[axis] - value) ** 2
                for axis, value in enumerate(centroid)
            )
            for centroid in centroids
        ]
    )
    return F.array_position(distances, F.array_min(distances))
